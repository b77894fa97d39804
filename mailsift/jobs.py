"""Ready-to-run jobs over a folder of stored tables, one function per job.

Each function takes a session and the folder holding the archive's tables
(``mail_archive``, ``mail_files``, ``mail_json``, ``staff_lines``, ``role_lines``, each a
``<name>.parquet``) and returns a lazy DataFrame. Jobs that write (sinks, ETL, maintenance)
put their output in a fresh folder under the session's checkpoint location and return the
rows read back from it.
"""

import secrets
from datetime import date, datetime, timezone

from pyspark.sql import functions as F

from mailsift.functions.dates import parse_date_header
from mailsift.functions.messages import split_recipient_header
from mailsift.operators import analytics, approx, circles, cores, graph, identities, learning, near_copies, phrases, quotes, replies, roles, search, text
from mailsift.plans import ingest, maintenance, production, pseudonyms, tables
from mailsift.plans import roles as role_plans
from mailsift.session import scratch_path, table_path
from mailsift.sinks import mail_tables as mail_sinks
from mailsift.sinks import roles as role_sinks
from mailsift.sources import mail_tables as mail_sources
from mailsift.sources import maildir
from mailsift.sources import roles as role_sources

# Where the stored listing of the mail tree says the files lie.
MAIL_ROOT = "file:/srv/mailroot/maildir"
# The company's own mail domain.
COMPANY_DOMAIN = "borealpower.example"
TOP_N = 10
TOP_TERMS_N = 20
# Data files that compaction leaves at most.
COMPACT_FILES = 4
STATS_YEAR = 2000
SCAN_YEAR = 2001
# Files with a modification time before this instant form the initial table of an upsert.
UPSERT_SPLIT = datetime(2001, 7, 1, tzinfo=timezone.utc)


def _mail(spark, d):
    return spark.read.parquet(table_path(d, "mail_archive"))


def _files(spark, d):
    return spark.read.parquet(table_path(d, "mail_files"))


def _json(spark, d):
    return spark.read.parquet(table_path(d, "mail_json"))


def _role_lines(spark, d):
    return spark.read.parquet(table_path(d, "role_lines"))


def _staff_lines(spark, d):
    return spark.read.parquet(table_path(d, "staff_lines"))


def _roles(spark, d):
    return role_sources.roles_from_csv_lines(_role_lines(spark, d))


def _most_frequent_sender(mail):
    return analytics.top_senders(mail.select("from"), 1).select("from")


# ---- counts and top-k --------------------------------------------------------------------


def top_senders(spark, d):
    return analytics.top_senders_from_paths(spark, [table_path(d, "mail_archive")], TOP_N)


def top_mailboxes(spark, d):
    return analytics.top_mailboxes(_mail(spark, d), TOP_N)


def mail_count(spark, d):
    return analytics.mail_count(_mail(spark, d))


def distinct_sender_count(spark, d):
    return analytics.distinct_sender_count(_mail(spark, d))


def mail_per_mailbox(spark, d):
    return analytics.mail_per_mailbox(_mail(spark, d))


def mail_per_year(spark, d):
    return analytics.mail_per_year(_mail(spark, d))


def header_count_stats(spark, d):
    return analytics.header_count_stats(_mail(spark, d), STATS_YEAR)


def total_attachments(spark, d):
    return analytics.total_attachments(_mail(spark, d))


def conditional_count(spark, d):
    return analytics.conditional_count(_mail(spark, d), analytics.even_recipient_count())


def mail_from_sender(spark, d):
    mail = _mail(spark, d)
    return analytics.mail_from_sender(mail, _most_frequent_sender(mail))


def mail_before_cutoff(spark, d):
    return analytics.mail_before_cutoff(_mail(spark, d))


def mail_from_domain(spark, d):
    return analytics.mail_from_domain(_mail(spark, d), COMPANY_DOMAIN)


def sender_local_part(spark, d):
    return analytics.sender_local_part(_mail(spark, d))


def mail_timestamps(spark, d):
    return analytics.mail_timestamps(_mail(spark, d))


def date_partition_keys(spark, d):
    return analytics.date_partition_keys(_mail(spark, d))


def header_value(spark, d):
    return analytics.header_value(_mail(spark, d), "UserName")


def explode_headers(spark, d):
    return analytics.explode_headers(_mail(spark, d))


def recipients_and_attachments(spark, d):
    return analytics.recipients_and_attachments(_mail(spark, d))


def message_fingerprints(spark, d):
    return analytics.message_fingerprints(_mail(spark, d))


def mail_per_weekday_hour(spark, d):
    return analytics.mail_per_weekday_hour(_mail(spark, d))


def internal_share_by_year(spark, d):
    return analytics.internal_share_by_year(_mail(spark, d), COMPANY_DOMAIN)


def sender_activity_by_year(spark, d):
    return analytics.sender_activity_by_year(_mail(spark, d))


def new_senders_by_month(spark, d):
    return analytics.new_senders_by_month(_mail(spark, d))


def mailbox_activity_span(spark, d):
    return analytics.mailbox_activity_span(_mail(spark, d))


def mailbox_folder_sizes(spark, d):
    return analytics.mailbox_folder_sizes(_mail(spark, d))


def bad_date_report(spark, d):
    return analytics.bad_date_report(_mail(spark, d))


def recipient_fanout_stats(spark, d):
    return analytics.recipient_fanout_stats(_mail(spark, d))


def top_recipients(spark, d):
    return analytics.top_recipients(_mail(spark, d), TOP_N)


def header_key_inventory(spark, d):
    return analytics.header_key_inventory(_mail(spark, d))


def attachment_type_summary(spark, d):
    return analytics.attachment_type_summary(_mail(spark, d))


def duplicate_messages(spark, d):
    return analytics.duplicate_messages(_mail(spark, d))


def thread_summary(spark, d):
    return analytics.thread_summary(_mail(spark, d))


# ---- text --------------------------------------------------------------------------------


def tokenize_text(spark, d):
    return text.tokenize_text(_mail(spark, d))


def remove_stop_words(spark, d):
    return text.remove_stop_words(text.tokenize_text(_mail(spark, d)))


def word_lengths(spark, d):
    return text.word_lengths(text.tokenize_text(_mail(spark, d)))


def word_length_histogram(spark, d):
    return text.word_length_histogram(text.tokenize_text(_mail(spark, d)))


def top_terms(spark, d):
    return text.top_terms(text.remove_stop_words(text.tokenize_text(_mail(spark, d))), TOP_TERMS_N)


def character_count(spark, d):
    return text.character_count(_mail(spark, d), ":")


# ---- roles -------------------------------------------------------------------------------


def roles_csv_scan(spark, d):
    return _roles(spark, d)


def roles_text_scan(spark, d):
    return role_sources.roles_from_text_lines(_role_lines(spark, d), header=True)


def mail_with_roles(spark, d):
    return roles.mail_with_roles(_mail(spark, d), _roles(spark, d))


def mail_per_role(spark, d):
    return roles.mail_per_role(_mail(spark, d), _roles(spark, d))


def sender_role_lookup(spark, d):
    mail, r = _mail(spark, d), _roles(spark, d)
    top = roles.most_frequent_role_sender_prefix(mail, r, 6).first()
    return roles.sender_role_lookup(mail, r, top["prefix"] if top else "")


def prepare_roles(spark, d):
    out = scratch_path(spark, "roles-csv")
    role_plans.prepare_roles(_staff_lines(spark, d), output=out)
    return role_sources.read_roles_csv_file(spark, out)


def roles_csv_sink(spark, d):
    roles_df, _ = role_plans.prepare_roles(_staff_lines(spark, d))
    out = scratch_path(spark, "roles-csv")
    role_sinks.write_roles_csv(roles_df, out)
    return role_sources.read_roles_csv_file(spark, out)


# ---- stored mail tables ------------------------------------------------------------------


def parquet_scan(spark, d):
    return mail_sources.read_parquet(spark, [table_path(d, "mail_archive")])


def parquet_sink(spark, d):
    out = scratch_path(spark, "mail-parquet")
    mail_sinks.write_parquet(_mail(spark, d), out)
    return mail_sources.read_parquet(spark, [out])


def avro_sink(spark, d):
    out = scratch_path(spark, "mail-avro")
    mail_sinks.write_avro(_mail(spark, d), out)
    return mail_sources.read_avro(spark, out)


def avro_scan(spark, d):
    return avro_sink(spark, d)


def json_scan(spark, d):
    """Good lines as mail; bad lines are stored beside them and counted in the log."""
    out = scratch_path(spark, "mail-json-scan")
    maintenance.json_exports_to_parquet(_json(spark, d), out, out + "-quarantine")
    return mail_sources.read_parquet(spark, out)


def json_sink(spark, d):
    out = scratch_path(spark, "mail-json")
    mail_sinks.write_json_lines(_mail(spark, d), out)
    return mail_sources.read_json_files(spark, out)


def year_partition_sink(spark, d):
    out = scratch_path(spark, "mail-by-year")
    mail_sinks.write_year_partitioned(_mail(spark, d), out)
    return mail_sources.read_year_layout(spark, out).groupBy("year").agg(F.count(F.lit(1)).alias("messages"))


def year_partition_scan(spark, d):
    out = scratch_path(spark, "mail-by-year")
    mail_sinks.write_year_partitioned(_mail(spark, d), out)
    return mail_sources.read_year(spark, out, SCAN_YEAR)


def sender_partition_sink(spark, d):
    out = scratch_path(spark, "mail-by-sender")
    mail_sinks.write_sender_partitioned(_mail(spark, d), out, COMPANY_DOMAIN)
    return mail_sources.read_sender_layout(spark, out).groupBy("from").agg(F.count(F.lit(1)).alias("messages"))


def sender_partition_scan(spark, d):
    mail = _mail(spark, d)
    out = scratch_path(spark, "mail-by-sender")
    mail_sinks.write_sender_partitioned(mail, out, COMPANY_DOMAIN)
    top = analytics.top_senders(analytics.mail_from_domain(mail, COMPANY_DOMAIN).select("from"), 1).first()
    address = top["from"] if top else "@" + COMPANY_DOMAIN
    return mail_sources.sender_count(spark, out, address)


def compact_mail_table(spark, d):
    root = scratch_path(spark, "mail-table")
    tables.adopt(spark, root, table_path(d, "mail_archive"))
    maintenance.compact_table(spark, root, num_files=COMPACT_FILES)
    return tables.read_current(spark, root)


def dedupe_mail_archive(spark, d):
    root = scratch_path(spark, "mail-table")
    tables.adopt(spark, root, table_path(d, "mail_archive"))
    maintenance.dedupe_table(spark, root)
    return tables.read_current(spark, root)


def validate_mail_table(spark, d):
    out = scratch_path(spark, "mail-defects")
    maintenance.write_defects(_mail(spark, d), out)
    return spark.read.parquet(out)


def archive_merge_json(spark, d):
    root = scratch_path(spark, "mail-table")
    tables.adopt(spark, root, table_path(d, "mail_archive"))
    maintenance.merge_json_exports(spark, root, _json(spark, d))
    return tables.read_current(spark, root)


def mail_json_to_parquet(spark, d):
    out = scratch_path(spark, "mail-from-json")
    maintenance.json_exports_to_parquet(_json(spark, d), out, out + "-quarantine")
    return mail_sources.read_parquet(spark, [out])


# ---- the raw mail tree -------------------------------------------------------------------


def maildir_scan(spark, d):
    return maildir.message_files(_files(spark, d), MAIL_ROOT).drop("modificationTime")


def maildir_scan_users(spark, d):
    files = _files(spark, d)
    biggest = maildir.message_files(files, MAIL_ROOT).groupBy("userName").count()
    users = [r["userName"] for r in biggest.orderBy(F.col("count").desc(), "userName").limit(3).collect()]
    return maildir.message_files(files, MAIL_ROOT, users + ["no-such-mailbox"]).drop("modificationTime")


def maildir_file_count(spark, d):
    return maildir.count_files(_files(spark, d), MAIL_ROOT)


def decode_messages(spark, d):
    msgs = maildir.message_files(_files(spark, d), MAIL_ROOT)
    return ingest.decode_messages(msgs).select("path", "text")


def _parsed(spark, d):
    msgs = maildir.message_files(_files(spark, d), MAIL_ROOT)
    return ingest.parse_messages(ingest.decode_messages(msgs))


def extract_headers(spark, d):
    return _parsed(spark, d).select("path", "headers", "rejected")


def extract_bodies(spark, d):
    return _parsed(spark, d).where(~F.col("rejected")).select("path", "body")


def normalize_dates(spark, d):
    return _parsed(spark, d).where(~F.col("rejected")).select("path", parse_date_header(ingest.header("Date")).alias("dateUtcEpoch"))


def split_recipients(spark, d):
    split = split_recipient_header
    return _parsed(spark, d).where(~F.col("rejected")).select(
        "path", split(ingest.header("To")).alias("to"), split(ingest.header("Cc")).alias("cc"), split(ingest.header("Bcc")).alias("bcc")
    )


def build_mail_fields(spark, d):
    return _parsed(spark, d).where(~F.col("rejected")).select("path", ingest.mail_fields().alias("mailFields"))


def build_mail_records(spark, d):
    return ingest.build_mail_records(_parsed(spark, d))


def etl_maildir_to_parquet(spark, d):
    out = scratch_path(spark, "mail-etl-parquet")
    ingest.etl_maildir_to_parquet(_files(spark, d), MAIL_ROOT, out)
    return mail_sources.read_parquet(spark, [out])


def etl_maildir_to_avro(spark, d):
    out = scratch_path(spark, "mail-etl-avro")
    ingest.etl_maildir_to_avro(_files(spark, d), MAIL_ROOT, out)
    return mail_sources.read_avro(spark, out)


def ingest_filter(spark, d):
    out = scratch_path(spark, "mail-etl-filtered")
    condition = F.col("from").endswith("@" + COMPANY_DOMAIN)
    ingest.etl_maildir_to_parquet(_files(spark, d), MAIL_ROOT, out, condition=condition)
    return mail_sources.read_parquet(spark, [out])


def ingest_audit(spark, d):
    return ingest.write_ingest_audit(_files(spark, d), MAIL_ROOT, scratch_path(spark, "ingest-audit"))


def mail_table_upsert(spark, d):
    files = _files(spark, d)
    split = F.lit(UPSERT_SPLIT)
    root = scratch_path(spark, "mail-table")
    first = scratch_path(spark, "mail-etl-parquet")
    ingest.etl_maildir_to_parquet(files.where(F.col("modificationTime") < split), MAIL_ROOT, first)
    tables.adopt(spark, root, first)
    maintenance.upsert_message_files(spark, root, files.where(F.col("modificationTime") >= split), MAIL_ROOT)
    return tables.read_current(spark, root)


# ---- estimates and graphs ----------------------------------------------------------------


def approx_distinct_senders(spark, d):
    return approx.approx_distinct_senders(_mail(spark, d))


def approx_heavy_senders(spark, d):
    return approx.heavy_senders(_mail(spark, d), 0.01)


def approx_body_length_quantiles(spark, d):
    return approx.body_length_quantiles(_mail(spark, d))


def communication_edges(spark, d):
    return graph.communication_edges(_mail(spark, d))


def communication_components(spark, d):
    return graph.connected_components(graph.communication_edges(_mail(spark, d)))


def communication_pagerank(spark, d):
    return graph.pagerank(graph.communication_edges(_mail(spark, d)))


def domain_traffic_matrix(spark, d):
    return graph.domain_traffic_matrix(_mail(spark, d))


# ---- SQL statements of the results (DuckDB, over the stored tables as views) ----------------
# Round trips through a sink return the stored rows unchanged.

MAIL_ARCHIVE_ROWS_SQL = "SELECT * FROM mail_archive"

YEAR_FOLDER_COUNTS_SQL = """
SELECT strftime(epoch_ms(dateUtcEpoch), '%Y') AS year, count(*) AS messages FROM mail_archive GROUP BY 1
"""

ONE_YEAR_ROWS_SQL = """
SELECT *, '2001' AS year FROM mail_archive WHERE year(epoch_ms(dateUtcEpoch)) = 2001
"""

COMPANY_SENDER_COUNTS_SQL = """
SELECT "from", count(*) AS messages FROM mail_archive WHERE suffix("from", '@borealpower.example') GROUP BY 1
"""

TOP_COMPANY_SENDER_COUNT_SQL = """
SELECT "from", count(*) AS count FROM mail_archive WHERE suffix("from", '@borealpower.example')
GROUP BY 1 ORDER BY count DESC, "from" LIMIT 1
"""


def reply_latency(spark, d):
    return replies.reply_latency(_mail(spark, d))


def body_topic_clusters(spark, d):
    return learning.body_topics(_mail(spark, d))


def sent_folder_classifier(spark, d):
    return learning.sent_folder_classifier(_mail(spark, d))


# ---- search and sharing ------------------------------------------------------------------

SEARCHES = ["pipeline capacity outage", "credit limit exposure", "hotel"]
#: Phrases, with how many other words may stand between each word and the next.
PHRASES = [("original message from", 0), ("credit limit", 0), ("credit exposure", 5), ("credit limit exposure", 10)]
PRODUCTION_TERMS = ["audit", "credit", "settlement"]


def correspondent_circles(spark, d):
    mail = spark.read.parquet(table_path(d, "mail_threads"))
    return circles.correspondent_circles(graph.communication_edges(mail))


def mail_search(spark, d):
    return search.mail_search(_mail(spark, d), SEARCHES, 20)


def mail_phrase_search(spark, d):
    index = scratch_path(spark, "word-index")
    phrases.write_word_index(_mail(spark, d), index)
    return phrases.search_phrases(spark, index, PHRASES)


def quoted_passages(spark, d):
    return quotes.quoted_passages(spark.read.parquet(table_path(d, "mail_threads")))


def near_duplicate_messages(spark, d):
    return near_copies.near_duplicate_messages(_mail(spark, d))


def core_correspondents(spark, d):
    return cores.core_correspondents(graph.communication_edges(_mail(spark, d)))


def sender_identities(spark, d):
    staff = role_plans.roles_from_staff_lines(_staff_lines(spark, d))
    return identities.sender_identities(_mail(spark, d), staff, COMPANY_DOMAIN)


def legal_production_set(spark, d):
    mail = spark.read.parquet(table_path(d, "mail_threads"))
    return production.write_production_set(mail, PRODUCTION_TERMS, date(2001, 1, 1), date(2001, 7, 1), scratch_path(spark, "production-set"))


def pseudonymised_archive(spark, d):
    """The secret is the session's ``spark.mailsift.secret`` (Spark redacts such settings in its
    logs); without one, pseudonyms are good for this run only."""
    secret = spark.conf.get("spark.mailsift.secret", None) or secrets.token_hex(32)
    return pseudonyms.write_pseudonymised(_mail(spark, d), secret, scratch_path(spark, "pseudonymised"))
