"""Command line for the four classifier jobs, for ``spark-submit`` or ``python -m mailsift``.

    count-build   --ham DIR [DIR ...] --spam DIR [DIR ...] --model PATH [--text PATH] [--percent N]
    count-predict --model-text PATH --input PATH [--out PATH]
    hashed-build  --ham DIR [DIR ...] --spam DIR [DIR ...] --model PATH [--subjects PATH] [--unit subject|word]
    hashed-predict --model PATH --input PATH [--out PATH]

Folders are read non-recursively; ``--input`` may be a file, a folder or a glob.
Reports are printed as one JSON object per line; verdicts are printed, or
written as Parquet to ``--out``.
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import DataFrame, SparkSession

from mailsift.config import RECOMMENDED_CONF
from mailsift.plans import count_jobs, hashed_jobs
from mailsift.sources import corpus, hashed_store, model_text


def _session() -> SparkSession:
    builder = SparkSession.builder.appName("mailsift")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _print_rows(df: DataFrame) -> None:
    for row in df.toLocalIterator():
        print(json.dumps(row.asDict(recursive=True), default=str))


def _emit(df: DataFrame, out: str | None) -> None:
    if out:
        df.write.mode("overwrite").parquet(out)
    else:
        _print_rows(df)


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="mailsift", description="Spam/ham classification of mail subject lines on Spark.")
    sub = p.add_subparsers(dest="command", required=True)
    cb = sub.add_parser("count-build", help="train the word-count classifier and report training accuracy")
    cb.add_argument("--ham", nargs="+", required=True)
    cb.add_argument("--spam", nargs="+", required=True)
    cb.add_argument("--model", required=True, help="folder for the model tables (replaced)")
    cb.add_argument("--text", help="also write the one-file text layout here (replaced)")
    cb.add_argument("--percent", type=int, default=100)
    cb.add_argument("--seed", type=int, default=42)
    cp = sub.add_parser("count-predict", help="classify mail with a count model in text layout")
    cp.add_argument("--model-text", required=True)
    cp.add_argument("--input", required=True)
    cp.add_argument("--out")
    hb = sub.add_parser("hashed-build", help="train the hashed classifier and report hold-out accuracy")
    hb.add_argument("--ham", nargs="+", required=True)
    hb.add_argument("--spam", nargs="+", required=True)
    hb.add_argument("--model", required=True, help="model folder; must not exist")
    hb.add_argument("--subjects", help="export the de-duplicated subjects here (replaced)")
    hb.add_argument("--unit", choices=("subject", "word"), default="subject")
    hb.add_argument("--seed", type=int, default=42)
    hp = sub.add_parser("hashed-predict", help="classify mail with a hashed model folder")
    hp.add_argument("--model", required=True)
    hp.add_argument("--input", required=True)
    hp.add_argument("--out")
    return p


def run(args: argparse.Namespace, spark: SparkSession) -> None:
    if args.command == "count-build":
        messages = corpus.scan_corpus_folders(spark, args.ham, args.spam)
        build = count_jobs.build_count_model(messages, model_path=args.model, percent=args.percent, seed=args.seed, text_path=args.text)
        _print_rows(build.report)
    elif args.command == "count-predict":
        model = model_text.load_count_model_text(spark, args.model_text)
        scored = count_jobs.classify_messages_with_counts(corpus.scan_message_files(spark, args.input), model)
        _emit(scored.select("msg_id", "subject", "n_tokens", "log_spam", "log_ham", "prediction", "verdict"), args.out)
    elif args.command == "hashed-build":
        messages = corpus.scan_corpus_folders(spark, args.ham, args.spam)
        build = hashed_jobs.build_hashed_model(
            messages, model_path=args.model, subjects_path=args.subjects, unit=args.unit, seed=args.seed
        )
        _print_rows(build.folder_counts)
        _print_rows(build.report)
    elif args.command == "hashed-predict":
        model = hashed_store.load_hashed_model_dir(spark, args.model)
        scored = hashed_jobs.classify_messages_with_hashes(corpus.scan_message_files(spark, args.input), model)
        _emit(scored.select("msg_id", "subject", "log_spam", "log_ham", "prediction", "verdict"), args.out)


def main(argv: list[str] | None = None) -> int:
    args = parser().parse_args(argv)
    run(args, _session())
    return 0


if __name__ == "__main__":
    sys.exit(main())
