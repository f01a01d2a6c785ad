"""Pretrained model adapters for retrieval and message generation. Model weights are not bundled with this package."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayput.messaging.compose import PLACEHOLDERS, Writer, fill_templates
from stayput.messaging.guardrails import Guardrails
from stayput.messaging.passages import Encoder

# A language model takes a batch of prompts and returns one completion per prompt.
LanguageModel = Callable[[Sequence[str]], Sequence[str | None]]

PROMPT = """Write a friendly message of at most %d characters to a subscriber who may cancel.
Use the language of the help passage. Promise nothing that is not stated here.
Action: %s
Name: %s
Coupon: %s
Main risk factor: %s
Help passage: %s"""


def sentence_encoder(
    model_dir: str, prefix: str = "", max_tokens: int = 512, batch_size: int = 32
) -> Encoder:
    """Return an encoder that runs an ONNX transformer and mean-pools its token embeddings.

    ``model_dir`` contains ``model.onnx`` and ``tokenizer.json`` and must be readable on every executor, for
    example via ``spark-submit --archives``. The model is loaded once per task. ``prefix`` is for models that
    expect one, such as ``"query: "``. Texts longer than ``max_tokens`` are encoded in windows, not truncated.
    """

    @F.arrow_udf("array<float>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        import onnxruntime
        import tokenizers

        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        model = onnxruntime.InferenceSession(f"{model_dir}/model.onnx", options)
        tokenizer = tokenizers.Tokenizer.from_file(f"{model_dir}/tokenizer.json")
        tokenizer.no_padding()
        tokenizer.enable_truncation(max_tokens)

        def sum_embeddings(windows: Sequence[list[int]]) -> np.ndarray:
            lengths = np.array([len(window) for window in windows])
            mask = (np.arange(max(lengths.max(), 1)) < lengths[:, None]).astype(
                np.int64
            )
            input_ids = np.zeros_like(mask)
            input_ids[mask == 1] = np.concatenate(windows)
            inputs = {
                "input_ids": input_ids,
                "attention_mask": mask,
                "token_type_ids": np.zeros_like(mask),
            }
            token_embeddings = model.run(
                None, {spec.name: inputs[spec.name] for spec in model.get_inputs()}
            )[0]
            return (token_embeddings * mask[..., None]).sum(axis=1)

        for texts in batches:
            encodings = tokenizer.encode_batch(
                [prefix + (text or "") for text in texts.to_pylist()]
            )
            windows = [
                part.ids
                for encoding in encodings
                for part in (encoding, *encoding.overflowing)
            ]
            offsets = np.cumsum(
                [0, *(1 + len(encoding.overflowing) for encoding in encodings[:-1])]
            )
            sums = np.vstack(
                [
                    sum_embeddings(windows[i : i + batch_size])
                    for i in range(0, len(windows), batch_size)
                ]
            )
            counts = np.add.reduceat([len(window) for window in windows], offsets)
            means = np.add.reduceat(sums, offsets) / np.maximum(counts, 1)[:, None]
            yield pa.array(list(means.astype(np.float32)))

    return lambda df, text_col: df.withColumn("embedding", encode(text_col))


def model_writer(
    load_model: Callable[[], LanguageModel], guardrails: Guardrails = Guardrails()
) -> Writer:
    """Return a writer that prompts a language model, falling back to the rule's template on guardrail failures.

    ``load_model`` is called once per task, so the model is loaded on the executors.
    """

    @F.arrow_udf("string")
    def generate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = load_model()
        for prompts in batches:
            yield pa.array(model(prompts.to_pylist()), pa.string())

    def compose_messages(message_inputs: DataFrame) -> DataFrame:
        prompt_args = [
            F.coalesce(name, F.lit("none")) for name in ("action_type", *PLACEHOLDERS)
        ]
        draft = generate.asNondeterministic()(
            F.format_string(PROMPT, F.lit(guardrails.max_chars), *prompt_args)
        )
        message = F.when(guardrails.verdict("draft") == "ok", F.col("draft")).otherwise(
            F.col("message")
        )
        return (
            fill_templates(message_inputs)
            .withColumn("draft", draft)
            .withColumn("message", message)
            .drop("draft")
        )

    return compose_messages
