"""Schemas and fixed values of the mail archive."""

from pyspark.sql import types as T

# Column-less default values that ingest writes when a header is absent.
DEFAULT_FROM = "XUnknownFrom@unknown.com"
DEFAULT_SUBJECT = "XUnknownSubject"
DEFAULT_BODY = "XUnknownBody"
DEFAULT_DATE = 0

# Header keys that have a column of their own and so are left out of mailFields.
COLUMN_HEADER_KEYS = ("Uuid", "From", "To", "Cc", "Bcc", "Date", "Subject", "Body")

# Provenance keys added to mailFields from the file's place in the mail tree.
USER_NAME = "UserName"
FOLDER_NAME = "FolderName"
FILE_NAME = "FileName"
PROVENANCE_KEYS = (USER_NAME, FOLDER_NAME, FILE_NAME)

# 1980-01-01T00:00:00Z in milliseconds: earlier dates are implausible for this archive.
PLAUSIBLE_DATE_CUTOFF_MS = 315532800000

ATTACHMENT_SCHEMA = T.StructType(
    [
        T.StructField("fileName", T.StringType(), True),
        T.StructField("size", T.IntegerType(), True),
        T.StructField("mimeType", T.StringType(), True),
        T.StructField("data", T.BinaryType(), True),
    ]
)

MAIL_SCHEMA = T.StructType(
    [
        T.StructField("uuid", T.StringType(), True),
        T.StructField("from", T.StringType(), True),
        T.StructField("to", T.ArrayType(T.StringType(), True), True),
        T.StructField("cc", T.ArrayType(T.StringType(), True), True),
        T.StructField("bcc", T.ArrayType(T.StringType(), True), True),
        T.StructField("dateUtcEpoch", T.LongType(), True),
        T.StructField("subject", T.StringType(), True),
        T.StructField("mailFields", T.MapType(T.StringType(), T.StringType(), True), True),
        T.StructField("body", T.StringType(), True),
        T.StructField("attachments", T.ArrayType(ATTACHMENT_SCHEMA, True), True),
    ]
)

MAIL_COLUMNS = tuple(f.name for f in MAIL_SCHEMA.fields)

# The schema a binary file listing of the mail tree gives.
RAW_FILE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType(), True),
        T.StructField("modificationTime", T.TimestampType(), True),
        T.StructField("length", T.LongType(), True),
        T.StructField("content", T.BinaryType(), True),
    ]
)

ROLE_COLUMNS = ("emailPrefix", "Name", "Position", "Location")

ROLES_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in ROLE_COLUMNS])

# Value used by the staff list and roles CSV for a field nobody knows.
UNKNOWN_ROLE_VALUE = "Unknown"


def mail_columns():
    """The mail table's columns, in schema order, as a list of names."""
    return list(MAIL_COLUMNS)
