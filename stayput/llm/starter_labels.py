"""Two small labelled training datasets to use until you have your own: web pages and documents with per-line labels.

All text is synthetic. The random generator is seeded, so the datasets are identical across runs.
"""

import re
from random import Random

from pyspark.sql import DataFrame, SparkSession

from stayput.session import create_small_df

SENTENCES = (
    "The ferry left the harbour an hour late, because the fog would not lift.",
    "Nobody on the council had expected the old mill to be sold so quickly.",
    "It rained.",
    "Yes.",
    "Why not?",
    "She measured the beam twice, cut it once, and still found it a little short.",
    "In 1987 the village had 412 inhabitants and a single shop.",
    "Write to the office at desk@example.org or call +1 (202) 555-0143 before noon.",
    "Prices rose by 4% to $12 in the EU, the report said.",
    "What a day!",
    "Der Zug fuhr langsam über die Brücke, und die Kinder winkten.",
    "Les élèves ont planté des arbres derrière l'école.",
    "El mercado abre los sábados, aunque llueva.",
    "A good stock needs bones, cold water, an onion and more patience than most cooks have.",
    "He had had enough of that.",
)
LINK_NAMES = (
    "Home",
    "News",
    "Sport",
    "Local weather",
    "About us",
    "Contact",
    "Archive",
    "Shop",
    "Jobs",
    "Sign in",
)
BOILERPLATE_NOTICES = (
    "Copyright 2021 Harbour Post. All rights reserved.",
    "We use cookies to improve your visit. Accept cookies or read our privacy policy.",
    "Subscribe to our newsletter",
    "This page is licensed under the terms of an open content license.",
    "Advertisement",
    "Privacy policy and terms of use",
)

# Page templates with and without markup that identifies the article. Sections in square brackets are randomly omitted.
SEMANTIC_LAYOUTS = (
    "[<header><h1>Harbour Post</h1></header>][<nav>{menu}</nav>][<div class='cookie-notice'><p>{print}</p></div>]"
    "<main><article>{article}[<ul>{menu}</ul>]</article>[<section id='comments'>{chatter}</section>]</main>"
    "[<aside>{chatter}</aside>][<footer><p>{print}</p></footer>]",
    "[<div id='top'>{menu}</div>][<div>{chatter}</div>]<div class='post'>{article}[<div class='ad'>{chatter}</div>]"
    "</div>[<div class='box'>{chatter}</div>][<div>{print}</div>]",
)
NON_SEMANTIC_LAYOUTS = (
    "[<div class='menu'>{menu}</div>][<div>{print}</div>]<div>{article}</div>[<div class='sidebar'>{chatter}</div>]"
    "[<form><p>{print}</p></form>][<div class='footer'>{chatter}</div>]",
    "[<div>Harbour Post</div>][<p>{print}</p><ul>{menu}</ul>]<div>{article}</div>[<div>{print}</div>]"
    "[<p>{links}</p><p>{print}</p>]",
    "<table>[<tr><td>{links}][<td>{print}]<tr><td>{article}[<td>{links}<h3>Most read</h3>{menu}][<td>{print}]</table>",
)


def generate_labelled_pages(
    spark: SparkSession, pages_per_layout: int = 30
) -> DataFrame:
    """Generate web pages (``html``) labelled with their expected ``main_text``."""
    rng = Random(0)
    pages = [
        _generate_page(rng, layout)
        for layout in SEMANTIC_LAYOUTS + NON_SEMANTIC_LAYOUTS
        for _ in range(pages_per_layout)
    ]
    minimal_pages = [(f"<p>{sentence}</p>", sentence) for sentence in SENTENCES]
    return create_small_df(
        spark, pages + minimal_pages, "html string, main_text string"
    ).coalesce(1)


def generate_labelled_lines(spark: SparkSession, n_docs: int = 300) -> DataFrame:
    """Generate documents (``text``) labelled with one ``boilerplate`` flag per line."""
    rng = Random(0)
    return create_small_df(
        spark,
        [_generate_document(rng) for _ in range(n_docs)],
        "text string, boilerplate array<boolean>",
    )


def _generate_prose(rng: Random, min_sentences: int = 1) -> str:
    return " ".join(
        rng.choices(SENTENCES, k=min_sentences + rng.choice((0, 0, 0, 1, 2, 4, 9)))
    )


def _generate_page(rng: Random, layout: str) -> tuple[str, str]:
    blocks = _generate_article(rng, layout in SEMANTIC_LAYOUTS)
    links = [
        f"<a href='/page'>{name}</a>"
        for name in rng.sample(LINK_NAMES, rng.randint(2, 5))
    ]
    teaser = f"<a href='/next'>Read on: {rng.choice(SENTENCES)}</a>"
    html = re.sub(
        r"\[(.*?)\]", lambda match: match[1] * (rng.random() < 0.6), layout
    ).format(
        article="".join(markup for markup, _ in blocks),
        menu="".join(f"<li>{link}</li>" for link in [*links, teaser]),
        links=" ".join(links),
        chatter="".join(
            f"<p>A reader says: {_generate_prose(rng)}</p>"
            for _ in range(rng.randint(1, 3))
        ),
        print=rng.choice(BOILERPLATE_NOTICES),
    )
    return html, "\n".join(text for _, text in blocks)


def _generate_article(rng: Random, is_semantic: bool) -> list[tuple[str, str]]:
    """Generate an article as a list of (markup, text) blocks.

    Short fragments appear only in semantic layouts, since elsewhere they are indistinguishable from boilerplate.
    """

    def build_block(tag: str, text: str, link_density: float = 0) -> tuple[str, str]:
        words = text.split()
        n_linked = int(len(words) * link_density)
        return (
            f"<{tag}><a href='/more'>{' '.join(words[:n_linked])}</a> {' '.join(words[n_linked:])}</{tag}>",
            text,
        )

    tag = rng.choice(("p", "p", "div"))
    min_sentences = 1 if is_semantic or tag == "p" else 4
    link_densities = (0, 0, 0, 0.2, 0.5, float(is_semantic and tag == "p"))
    blocks = [
        build_block(
            tag, _generate_prose(rng, min_sentences), rng.choice(link_densities)
        )
        for _ in range(rng.randint(1, 7))
    ]
    if is_semantic:
        blocks.insert(
            rng.randint(0, len(blocks)),
            build_block("li", f"{rng.randint(2, 9)} cups of flour"),
        )
    title = [build_block(rng.choice(("h1", "h2")), rng.choice(SENTENCES)[:-1])]
    return title * (rng.random() < 0.8) + blocks


def _generate_document(rng: Random) -> tuple[str, list[bool]]:
    """Generate a document and its per-line boilerplate labels.

    Each document is mostly prose or mostly one type of noise, occasionally mixed with the other. A boilerplate notice
    or menu line may be added at either end.
    """
    noise_func = rng.choice(
        (
            _generate_menu_line,
            _generate_uppercase_line,
            _generate_symbol_line,
            _generate_repetitive_line,
            _generate_numeric_line,
        )
    )
    noise_probability = rng.choice((0.0, 0.0, 0.15, 0.85, 1.0))
    lines = []
    for _ in range(rng.randint(1, 12)):
        if rng.random() < noise_probability:
            lines.append((noise_func(rng, _generate_prose(rng, 2).split()), True))
        else:
            text = _generate_prose(rng)
            lines.append(
                (
                    rng.choice(
                        (text, text, text, text[:-1], text.lower(), text[:-1].lower())
                    ),
                    False,
                )
            )
    for position in (len(lines), 0):
        if rng.random() < 0.3:
            lines.insert(
                position,
                (
                    rng.choice(
                        (
                            *BOILERPLATE_NOTICES,
                            _generate_menu_line(rng, list(LINK_NAMES)),
                        )
                    ),
                    True,
                ),
            )
    return "\n".join(text for text, _ in lines), [
        is_boilerplate for _, is_boilerplate in lines
    ]


def _generate_menu_line(rng: Random, words: list[str]) -> str:
    return rng.choice((" | ", " | ", " > ", " • ", " / ", " - ")).join(words)


def _generate_uppercase_line(rng: Random, words: list[str]) -> str:
    suffix = rng.choice(("", "!", "!!!"))
    return " ".join(word.upper() + suffix for word in words)


def _generate_symbol_line(rng: Random, words: list[str]) -> str:
    return " ".join(word + rng.choice("#*$%&~=") * rng.randint(1, 4) for word in words)


def _generate_repetitive_line(rng: Random, words: list[str]) -> str:
    n_repeats = rng.randint(3, 9)
    return " ".join(word for word in words[:8] for _ in range(n_repeats))


def _generate_numeric_line(rng: Random, words: list[str]) -> str:
    return " ".join(str(rng.randrange(10 ** rng.randint(1, 6))) for _ in words)
