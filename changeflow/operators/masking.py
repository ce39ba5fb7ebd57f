"""Copies of the change log without personal data, for test systems that replay real traffic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeflow.functions.changes import with_decoded
from changeflow.functions.codec import encode_envelope, frame_header
from changeflow.schemas import IMAGE_FIELD_NAMES

# Fields of a customer image that hold personal data.
PERSONAL_FIELDS = [
    "first_name", "middle_name", "last_name", "email", "phone_number", "date_of_birth", "account_number", "street_address", "tax_id", "notes",
]


def pseudonym(text: Column, secret: str) -> Column:
    """Hex digits of a hash of secret and text, as many as the text has bytes in UTF-8. Equal texts get equal ones."""
    size = F.octet_length(text)
    digits = F.sha2(F.concat(F.lit(secret), text), 256)
    return F.substring(F.repeat(digits, F.ceil(size / 64).cast("int")), F.lit(1), size)


def masked_log(log: DataFrame, secret: str, suffix: str = ".masked") -> DataFrame:
    """The log's records, copies included, under topics of their own, with pseudonyms in both row images.

    Positions, times, keys, headers and registry frames stay. Tombstones stay as well. Values that can't be decoded could
    hide personal data, so their records are left out."""
    read = with_decoded(log).where(F.col("value").isNull() | F.col("ev.decoded"))

    def masked(side: str) -> Column:
        image = F.col(f"ev.{side}")
        fields = [(pseudonym(image[n], secret) if n in PERSONAL_FIELDS else image[n]).alias(n) for n in IMAGE_FIELD_NAMES]
        return F.when(image.isNotNull(), F.struct(*fields)).alias(side)

    event = F.struct(masked("before"), masked("after"), "ev.source", "ev.op", "ev.ts_ms", "ev.transaction_id")
    header = F.substring(F.col("value"), F.lit(1), frame_header("value")["payload_start"])
    return read.withColumn("value", F.concat(header, encode_envelope(event))).withColumn("topic", F.concat("topic", F.lit(suffix))).drop("ev")
