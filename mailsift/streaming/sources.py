"""Streams of arriving message files, with the binary file listing's columns."""

from mailsift.schema import RAW_FILE_SCHEMA


def mail_tree_stream(spark, root, max_files_per_trigger=None):
    """Files arriving under a mail tree, oldest first, as they are written to storage."""
    reader = spark.readStream.format("binaryFile").schema(RAW_FILE_SCHEMA).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.load(root.rstrip("/") + "/*/*").select(*[f.name for f in RAW_FILE_SCHEMA.fields])


def listing_stream(spark, landing, max_files_per_trigger=None):
    """A stream of stored file listings (Parquet with the listing's columns) dropped into a
    landing folder. All files that wait there make one batch, unless a number is given."""
    reader = spark.readStream.schema(RAW_FILE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(landing)
