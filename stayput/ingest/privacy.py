"""Authenticated encryption (AES-256-GCM) of PII columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayput.session import create_small_df

PERSONAL_COLUMNS = ("holder_name", "email", "phone")
KEY_BYTES = 32


def encrypt_columns(
    df: DataFrame, columns: Sequence[str], key: bytes, id_column: str
) -> DataFrame:
    """Replace each of the given string columns with an encrypted ``<column>_enc``, preserving nulls.

    Each value uses a random nonce, so equal plaintexts produce different ciphertexts. The column name and
    ``id_column`` value are the associated data, so a ciphertext copied to another row or column fails to decrypt.
    """
    key_subquery = _key_as_subquery(df, key)
    encrypted_columns = {
        f"{name}_enc": F.aes_encrypt(
            F.col(name).cast("binary"),
            key_subquery,
            F.lit("GCM"),
            aad=_associated_data(name, id_column),
        )
        for name in columns
    }
    return df.withColumns(encrypted_columns).drop(*columns)


def decrypt_columns(
    df: DataFrame, columns: Sequence[str], key: bytes, id_column: str
) -> DataFrame:
    """Undo :func:`encrypt_columns`. The job fails on a wrong key or on altered bytes."""
    key_subquery = _key_as_subquery(df, key)
    decrypted_columns = {
        name: F.aes_decrypt(
            f"{name}_enc",
            key_subquery,
            F.lit("GCM"),
            aad=_associated_data(name, id_column),
        ).cast("string")
        for name in columns
    }
    return df.withColumns(decrypted_columns).drop(*[f"{name}_enc" for name in columns])


def _key_as_subquery(df: DataFrame, key: bytes) -> Column:
    """Wrap the key in a scalar subquery, since a literal would expose it in query plans and event logs."""
    if len(key) != KEY_BYTES:
        raise ValueError(f"the key must have {KEY_BYTES} bytes, got {len(key)}")
    return create_small_df(df.sparkSession, [(key,)], "secret binary").scalar()


def _associated_data(column: str, id_column: str) -> Column:
    return F.concat_ws(":", F.lit(column), F.col(id_column).cast("string")).cast(
        "binary"
    )
