"""Command line for the main jobs, for use with ``spark-submit`` or ``python -m mailsift``.

    python -m mailsift ingest --mail-dir hdfs:///mail/maildir --output hdfs:///mail/table [--format avro]
                              [--users doe-j,roe-r] [--overwrite]
    python -m mailsift audit --mail-dir hdfs:///mail/maildir --output hdfs:///mail/audit
    python -m mailsift top-senders --n 10 hdfs:///mail/table [more tables...]
"""

import argparse
import json
import sys

from mailsift.operators import analytics
from mailsift.plans import ingest
from mailsift.session import build_session


def _parser():
    p = argparse.ArgumentParser(prog="mailsift")
    sub = p.add_subparsers(dest="command", required=True)
    i = sub.add_parser("ingest", help="mail tree to the typed mail table")
    i.add_argument("--mail-dir", required=True)
    i.add_argument("--output", required=True)
    i.add_argument("--format", choices=("parquet", "avro"), default="parquet")
    i.add_argument("--users", default="", help="comma-separated mailboxes; empty means all")
    i.add_argument("--overwrite", action="store_true")
    i.add_argument("--files", type=int, default=None, help="number of output files")
    a = sub.add_parser("audit", help="status of every file of a mail tree")
    a.add_argument("--mail-dir", required=True)
    a.add_argument("--output", required=True)
    t = sub.add_parser("top-senders", help="the n most frequent senders")
    t.add_argument("--n", type=int, default=10)
    t.add_argument("paths", nargs="*")
    return p


def main(argv=None):
    args = _parser().parse_args(argv)
    spark = build_session()
    if args.command == "ingest":
        users = [u for u in args.users.split(",") if u]
        report = ingest.ingest_mail_tree(spark, args.mail_dir, args.output, users, args.format, overwrite=args.overwrite, num_files=args.files)
        print(json.dumps(report))
    elif args.command == "audit":
        details = ingest.ingest_audit_tree(spark, args.mail_dir)
        details.write.mode("errorifexists").parquet(args.output)
        written = spark.read.parquet(args.output).groupBy("status").count()
        for row in written.collect():
            print(f"{row['status']}\t{row['count']}")
    else:
        for row in analytics.top_senders_from_paths(spark, args.paths, args.n).collect():
            print(f"{row['from']}\t{row['count']}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
