"""A copy of the archive that can be shared: every mail address is replaced consistently.

Pseudonyms are keyed digests (HMAC). The secret travels inside the functions that tasks run, and
so stays out of query plans and event logs, where a value in an expression would appear.
"""

import hashlib
import hmac
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.schema import FOLDER_NAME, USER_NAME

MASKED = "@masked.invalid"
ADDRESS = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]*[A-Za-z0-9]"
#: Stretches an address cannot reach beyond; looking inside them keeps long texts linear.
STRETCH = re.compile(r"[A-Za-z0-9._%+@-]+")


def pseudonym(value: str, secret: bytes) -> str:
    return hmac.new(secret, value.encode(), hashlib.sha256).hexdigest()[:32]


def mask_addresses(text: str, secret: bytes) -> str:
    """A text with each address replaced; ASCII case does not tell addresses apart."""
    if "@" not in text:
        return text
    masked = lambda m: pseudonym(m[0].lower(), secret) + MASKED
    return STRETCH.sub(lambda m: re.sub(ADDRESS, masked, m[0]) if "@" in m[0] else m[0], text)


def pseudonymised(mail: DataFrame, secret: str) -> DataFrame:
    """Every message with masked addresses in sender, recipients, subject and body.

    ``mailbox`` is the pseudonym of the mailbox's name, ``folder`` its folder as it is. Other
    headers and attachments are left out. NULLs, order and repeats stay.
    """
    if not secret:
        raise ValueError("a secret is required")
    key = secret.encode()

    @F.arrow_udf("string")
    def masked(texts: pa.Array) -> pa.Array:
        return pa.array([None if t is None else mask_addresses(t, key) for t in texts.to_pylist()], pa.string())

    @F.arrow_udf("array<string>")
    def masked_list(lists: pa.Array) -> pa.Array:
        return pa.array([None if x is None else [None if t is None else mask_addresses(t, key) for t in x] for x in lists.to_pylist()], pa.list_(pa.string()))

    @F.arrow_udf("string")
    def named(names: pa.Array) -> pa.Array:
        return pa.array([None if n is None else pseudonym("mailbox\n" + n, key) for n in names.to_pylist()], pa.string())

    field = lambda name: F.try_element_at(F.col("mailFields"), F.lit(name))
    return mail.select(
        "uuid",
        masked("from").alias("from"),
        *[masked_list(c).alias(c) for c in ("to", "cc", "bcc")],
        "dateUtcEpoch",
        masked("subject").alias("subject"),
        masked("body").alias("body"),
        named(field(USER_NAME)).alias("mailbox"),
        field(FOLDER_NAME).alias("folder"),
    )


def write_pseudonymised(mail: DataFrame, secret: str, output: str) -> DataFrame:
    """Write the shareable table, and fail if an address that is no pseudonym is left in it."""
    pseudonymised(mail, secret).write.parquet(output)
    written = mail.sparkSession.read.parquet(output)
    texts = F.concat_ws("\n", "from", "to", "cc", "bcc", "subject", "body")
    left = F.regexp_replace(texts, rf"[0-9a-f]{{32}}{re.escape(MASKED)}", " ").rlike(rf"(?<![A-Za-z0-9._%+-]){ADDRESS}")
    if not written.where(left).isEmpty():
        raise RuntimeError(f"addresses are left in {output}")
    return written
