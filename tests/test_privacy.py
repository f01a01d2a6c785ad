"""Tests for PII column encryption. The key and all names are synthetic."""

import hashlib

import pytest
from pyspark.sql import functions as F

from stayput.ingest.privacy import PERSONAL_COLUMNS, decrypt_columns, encrypt_columns
from stayput.ingest.queries import pii_encrypt
from stayput.session import checkpoint_rows, create_small_df
from tests.support import get_dirty_data_dir, read_table, collect_sorted_tuples

KEY = b"a made-up key for the tests only"
PEOPLE = [(1, " 김 Sample "), (2, " 김 Sample "), (3, ""), (4, None)]


@pytest.fixture(scope="module")
def encrypted(spark):
    return encrypt_columns(
        create_small_df(spark, PEOPLE, "id int, name string"), ["name"], KEY, "id"
    )


def test_encryption_round_trips_without_leaking_plaintext(encrypted):
    assert encrypted.columns == ["id", "name_enc"]
    ciphertexts = dict(collect_sorted_tuples(encrypted))
    assert (
        ciphertexts[1][:12] != ciphertexts[2][:12] and b"Sample" not in ciphertexts[1]
    )
    assert ciphertexts[3] and ciphertexts[4] is None
    assert (
        collect_sorted_tuples(
            decrypt_columns(checkpoint_rows(encrypted), ["name"], KEY, "id")
        )
        == PEOPLE
    )


def test_key_is_not_exposed_in_query_plan(encrypted):
    plans = encrypted._jdf.queryExecution().toString()
    assert KEY.hex() not in plans.lower() and KEY.decode() not in plans


@pytest.mark.parametrize(
    ("key", "column", "change"),
    [
        (KEY[::-1], "id", "id"),
        (KEY, "name_enc", "concat(name_enc, X'00')"),
        (KEY, "id", "id + 1"),
    ],
    ids=["wrong key", "altered bytes", "moved to another row"],
)
def test_decryption_fails_on_wrong_key_or_tampering(encrypted, key, column, change):
    with pytest.raises(Exception, match="AES_CRYPTO_ERROR"):
        decrypt_columns(
            encrypted.withColumn(column, F.expr(change)), ["name"], key, "id"
        ).collect()


def test_short_key_is_rejected(encrypted):
    with pytest.raises(ValueError, match="32 bytes"):
        decrypt_columns(encrypted, ["name"], KEY[:16], "id")


def test_stored_subscriptions_decrypt_to_original_values(spark):
    def compute_sha256(text):
        return None if text is None else hashlib.sha256(text.encode()).hexdigest()

    source_rows = read_table(get_dirty_data_dir(), "subscriptions")
    expected = sorted(
        (row["sbsc_id"], *(compute_sha256(row[column]) for column in PERSONAL_COLUMNS))
        for row in source_rows
    )
    result_df = pii_encrypt(spark, get_dirty_data_dir(), KEY)
    assert (
        collect_sorted_tuples(
            result_df, "sbsc_id", *[f"{column}_sha" for column in PERSONAL_COLUMNS]
        )
        == expected
    )
