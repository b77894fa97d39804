"""Sinks, layouts and maintained tables: round trips, overwrite guards, compression, pruning."""

import glob
import os
from collections import Counter
from datetime import datetime, timezone

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from compare import norm
from mailsift.operators import quality
from mailsift.plans import ingest, maintenance
from mailsift.plans import tables as versioned
from mailsift.schema import MAIL_SCHEMA
from mailsift.sinks import mail_tables as sinks
from mailsift.sources import mail_tables as src
from mailsift.sources import maildir

ROOT = "file:/srv/mailroot/maildir"


def mail(spark, folder):
    return spark.read.parquet(os.path.join(folder, "mail_archive.parquet"))


def bag(df, drop=()):
    cols = [c for c in df.columns if c not in drop]
    return Counter(repr(tuple(norm(x) for x in r)) for r in df.select(*cols).collect())


def data_files(path, suffix):
    return [f for f in glob.glob(os.path.join(path, "**", "*" + suffix), recursive=True)]


def test_parquet_sink_guard_and_snappy(spark, tables, tmp_path):
    m = mail(spark, tables("odd"))
    out = str(tmp_path / "p")
    sinks.write_parquet(m, out)
    assert bag(src.read_parquet(spark, [out])) == bag(m)
    before = sorted(os.listdir(out))
    with pytest.raises(Exception):
        sinks.write_parquet(m, out)
    assert sorted(os.listdir(out)) == before
    for f in data_files(out, ".parquet"):
        meta = pq.ParquetFile(f).metadata
        assert all(meta.row_group(0).column(i).compression == "SNAPPY" for i in range(meta.num_columns)) if meta.num_row_groups else True
    sinks.write_parquet(m.limit(5), out, overwrite=True)
    assert src.read_parquet(spark, [out]).count() == 5


def test_parquet_scan_lists(spark, tables):
    path = os.path.join(tables("odd"), "mail_archive.parquet")
    assert src.read_parquet(spark, [path, path]).count() == 2 * mail(spark, tables("odd")).count()
    with pytest.raises(ValueError):
        src.read_parquet(spark, [])


def test_avro_round_trip(spark, tables, tmp_path):
    m = mail(spark, tables("odd"))
    out = str(tmp_path / "a")
    sinks.write_avro(m, out)
    back = src.read_avro(spark, out)
    assert back.columns == list(m.columns)
    assert bag(back) == bag(m)
    files = data_files(out, ".avro")
    assert files and all(b"snappy" in open(f, "rb").read(1 << 16) for f in files)
    with pytest.raises(Exception):
        sinks.write_avro(m, out)
    sinks.write_avro(m.limit(3), out, overwrite=True)
    assert src.read_avro(spark, out).count() == 3


def test_json_sink_single_file(spark, tables, tmp_path):
    m = mail(spark, tables("odd"))
    out = str(tmp_path / "j")
    sinks.write_json_lines(m, out, single_file=True)
    parts = data_files(out, ".json")
    assert len(parts) == 1
    with open(parts[0], encoding="utf-8") as fh:
        assert sum(1 for _ in fh) == m.count()
    assert bag(src.read_json_files(spark, out)) == bag(m)


def test_year_layout_prunes(spark, tables, tmp_path):
    m = mail(spark, tables("odd"))
    out = str(tmp_path / "y")
    sinks.write_year_partitioned(m, out)
    folders = sorted(os.path.basename(p) for p in glob.glob(os.path.join(out, "year=*")))
    years = sorted({f"year={r[0]}" for r in m.select(F.lpad(F.year(F.expr("timestampadd(MILLISECOND, dateUtcEpoch, timestamp_ntz'1970-01-01 00:00:00')")).cast("string"), 4, "0")).collect()})
    assert folders == years
    one = src.read_year(spark, out, 2001)
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan and "= 2001" in plan
    want = m.where((F.col("dateUtcEpoch") >= 978307200000) & (F.col("dateUtcEpoch") < 1009843200000))
    assert bag(one.drop("year")) == bag(want)
    if "year=0001" in folders:
        assert src.read_year(spark, out, 1).count() > 0


def test_sender_layout_round_trip(spark, tmp_path):
    # Made-up senders, one with characters that folder names must escape.
    rows = [
        ("u1", "a/b=c@corp.example", None, None, None, 1, "s", None, "b", None),
        ("u2", "a/b=c@corp.example", None, None, None, 2, "s", None, "b", None),
        ("u3", "x@corp.example", None, None, None, 3, "s", None, "b", None),
        ("u4", "x@Corp.example", None, None, None, 4, "s", None, "b", None),
        ("u5", "y@sub.corp.example", None, None, None, 5, "s", None, "b", None),
    ]
    m = spark.createDataFrame(rows, MAIL_SCHEMA)
    out = str(tmp_path / "s")
    sinks.write_sender_partitioned(m, out, "corp.example")
    counts = {r["from"]: r["count"] for r in src.read_sender_layout(spark, out).groupBy("from").count().collect()}
    assert counts == {"a/b=c@corp.example": 2, "x@corp.example": 1}
    q = src.sender_count(spark, out, "a/b=c@corp.example")
    assert q.first()["count"] == 2
    assert "PartitionFilters" in q._jdf.queryExecution().executedPlan().toString()
    assert src.sender_count(spark, out, "nobody@corp.example").first()["count"] == 0


def test_compaction_switches_whole_versions(spark, tables, tmp_path):
    folder = tables("odd")
    root = str(tmp_path / "t")
    versioned.adopt(spark, root, os.path.join(folder, "mail_archive.parquet"))
    base, first = versioned.snapshot(spark, root)
    location = maintenance.compact_table(spark, root, 4)
    assert versioned.snapshot(spark, root) == (base + 1, [location]) and first != [location]
    assert len(data_files(location, ".parquet")) <= 4
    assert bag(versioned.read_current(spark, root)) == bag(mail(spark, folder))


def test_compaction_copies_whole_parts(spark, tmp_path):
    # Made-up messages in twelve files; dealing rows out anew would mix each file's rows over both new ones.
    rows = [(f"u{i:04d}", "x@corp.example", None, None, None, i, "s", None, "b", None) for i in range(1200)]
    old, root = str(tmp_path / "old"), str(tmp_path / "t")
    spark.createDataFrame(rows, MAIL_SCHEMA).repartitionByRange(12, "uuid").write.parquet(old)
    versioned.adopt(spark, root, old)
    location = maintenance.compact_table(spark, root, 2)
    uuids = lambda folder: [{r.uuid for r in spark.read.parquet(f).select("uuid").collect()} for f in data_files(folder, ".parquet")]
    new = uuids(location)
    assert len(new) == 2 and sum(map(len, new)) == 1200 and min(map(len, new)) >= 400
    assert all(any(part <= whole for whole in new) for part in uuids(old))


def test_dedupe_report(spark, tables, tmp_path):
    folder = tables("odd")
    root = str(tmp_path / "t")
    versioned.adopt(spark, root, os.path.join(folder, "mail_archive.parquet"))
    report = maintenance.dedupe_table(spark, root)
    kept = versioned.read_current(spark, root)
    assert report["kept"] == kept.count()
    assert report["copies_removed"] == mail(spark, folder).count() - kept.count()
    assert quality.dedupe_mail(kept).count() == kept.count()


def test_merge_json(spark, tables, tmp_path):
    folder = tables("odd")
    root = str(tmp_path / "t")
    versioned.adopt(spark, root, os.path.join(folder, "mail_archive.parquet"))
    lines = spark.read.parquet(os.path.join(folder, "mail_json.parquet"))
    before = versioned.snapshot(spark, root)[1]
    report = maintenance.merge_json_exports(spark, root, lines)
    assert versioned.snapshot(spark, root)[1][:-1] == before
    merged = versioned.read_current(spark, root)
    archive = mail(spark, folder)
    good = src.read_json_lines(lines)
    new_ids = good.where("uuid IS NOT NULL").select("uuid").distinct().join(archive.select("uuid"), "uuid", "left_anti")
    assert merged.count() == archive.count() + new_ids.count() == archive.count() + report["inserted"]
    assert report["skipped_null_uuid"] == good.where("uuid IS NULL").count()
    assert bag(merged.join(archive.select("uuid"), "uuid", "left_semi")) == bag(archive)
    assert merged.select("uuid").distinct().count() == merged.count()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_upsert_equals_full_ingest(spark, tables, tmp_path, scale):
    folder = tables(scale)
    files = spark.read.parquet(os.path.join(folder, "mail_files.parquet"))
    split = F.lit(datetime(2001, 7, 1, tzinfo=timezone.utc))
    first = str(tmp_path / "first")
    ingest.etl_maildir_to_parquet(files.where(F.col("modificationTime") < split), ROOT, first)
    root = str(tmp_path / "t")
    versioned.adopt(spark, root, first)
    before = spark.read.parquet(first)
    report = maintenance.upsert_message_files(spark, root, files.where(F.col("modificationTime") >= split), ROOT)
    merged = versioned.read_current(spark, root)
    full = str(tmp_path / "full")
    ingest.etl_maildir_to_parquet(files, ROOT, full)
    # A key whose new version is rejected keeps its old record; otherwise the result is a full ingest.
    updated = ingest.mail_records(files.where(F.col("modificationTime") >= split), ROOT, check_root=False)
    assert report["inserted"] + report["replaced"] == updated.count()
    assert report["unchanged"] + report["replaced"] == before.count()
    key = F.concat_ws("/", F.col("mailFields")["UserName"], F.col("mailFields")["FolderName"], F.col("mailFields")["FileName"])
    update_files = maildir.message_files(files.where(F.col("modificationTime") >= split), ROOT, check_root=False)
    parsed = ingest.parse_messages(ingest.decode_messages(update_files))
    rejected = parsed.where("rejected").select(F.concat_ws("/", "userName", "folderName", "fileName").alias("k"))
    kept_old = before.withColumn("k", key).join(rejected, "k", "left_semi").drop("k")
    rest = spark.read.parquet(full).withColumn("k", key).join(rejected, "k", "left_anti").drop("k")
    assert bag(merged, drop=("uuid",)) == bag(rest.unionByName(kept_old), drop=("uuid",))
    assert merged.count() == report["unchanged"] + report["inserted"] + report["replaced"]


def test_etl_guards_and_report(spark, tables, tmp_path):
    folder = tables("sf0.01")
    files = spark.read.parquet(os.path.join(folder, "mail_files.parquet"))
    out = str(tmp_path / "e")
    report = ingest.etl_maildir_to_parquet(files, ROOT, out)
    audit = {r["status"]: r["files"] for r in ingest.ingest_audit(files, ROOT).collect()}
    assert report["rejected"] == audit.get("rejected", 0)
    assert report["bad_dates"] == audit.get("bad_date", 0)
    assert report["processed"] == spark.read.parquet(out).count() == audit.get("ok", 0) + audit.get("bad_date", 0)
    with pytest.raises(Exception):
        ingest.etl_maildir_to_parquet(files, ROOT, out)
    with pytest.raises(ValueError):
        ingest.etl_maildir_to_parquet(files, "file:/nowhere", str(tmp_path / "x"))
    avro = str(tmp_path / "a")
    ingest.etl_maildir_to_avro(files, ROOT, avro)
    assert bag(src.read_avro(spark, avro)) == bag(spark.read.parquet(out))
    filt = str(tmp_path / "f")
    cond = F.col("from").endswith("@borealpower.example")
    ingest.etl_maildir_to_parquet(files, ROOT, filt, condition=cond)
    assert bag(spark.read.parquet(filt)) == bag(spark.read.parquet(out).where(cond))


def test_compaction_follows_stored_size(spark, tables, tmp_path):
    folder = tables("odd")
    root = str(tmp_path / "t")
    versioned.adopt(spark, root, os.path.join(folder, "mail_archive.parquet"))
    location = maintenance.compact_table(spark, root, file_bytes=64 * 1024)
    size = maintenance.stored_bytes(spark, os.path.join(folder, "mail_archive.parquet"))
    assert len(data_files(location, ".parquet")) == max(1, -(-size // (64 * 1024)))
    assert bag(versioned.read_current(spark, root)) == bag(mail(spark, folder))


def test_of_two_changes_one_fails(spark, tables, tmp_path):
    root = str(tmp_path / "t")
    versioned.adopt(spark, root, os.path.join(tables("odd"), "mail_archive.parquet"))
    base, locations = versioned.snapshot(spark, root)
    rows = versioned.read_current(spark, root).limit(1)
    versioned.publish(spark, rows, root, base, keep=locations)
    with pytest.raises(versioned.ConcurrentChange):
        versioned.publish(spark, rows, root, base)
    assert versioned.read_current(spark, root).count() == mail(spark, tables("odd")).count() + 1


def test_upsert_rewrites_only_files_with_replaced_records(spark, tmp_path):
    # Made-up message files: one stored file per mailbox.
    from mailsift.schema import RAW_FILE_SCHEMA

    when = datetime(2001, 1, 1, tzinfo=timezone.utc)
    files = lambda *names: spark.createDataFrame([(f"{ROOT}/{n}", when, 9, b"A: 1\n\nnew") for n in names], RAW_FILE_SCHEMA)
    root = str(tmp_path / "t a")
    versioned.adopt(spark, root, str(tmp_path / "first"))
    ingest.mail_records(files("a/in/1.", "a/in/2."), ROOT).drop("path").coalesce(1).write.parquet(str(tmp_path / "first"))
    ingest.mail_records(files("b/in/1."), ROOT).drop("path").coalesce(1).write.mode("append").parquet(str(tmp_path / "first"))
    report = maintenance.upsert_message_files(spark, root, files("a/in/2.", "c/in/1."), ROOT)
    assert report == {"inserted": 1, "replaced": 1, "unchanged": 2}
    kept = versioned.snapshot(spark, root)[1][:-1]
    assert len([k for k in kept if k.endswith(".parquet")]) >= 1 and versioned.read_current(spark, root).count() == 4
    assert maintenance.upsert_message_files(spark, root, files("a/in/2.").limit(0), ROOT) == {"inserted": 0, "replaced": 0, "unchanged": 4}
