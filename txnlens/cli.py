"""Command-line interface: one subcommand per job, each with an input and an output path."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from txnlens import schemas
from txnlens.models.boosting import DEFAULT_CLASSIFIER_SETTINGS
from txnlens.operators.labels import add_target_label, summarize_verdicts
from txnlens.plans import (
    amendments,
    features,
    importance,
    ingest,
    labelling,
    later,
    modelling,
    preprocess,
    profile_report,
    spending_report,
    stages,
    tuning,
)
from txnlens.plans.model_features import read_model_features
from txnlens.session import build_session
from txnlens.sources.scratch import materialize
from txnlens.streaming import alerts, cleaning, recent, totals, verdicts
from txnlens.streaming.jobs import StreamJob, read_file_stream

CliArgs = argparse.Namespace

_OPTIONS = {
    "--strict": {"action": "store_true", "help": "fail on malformed times"},
    "--infer": {
        "action": "store_true",
        "help": "infer the CSV column types from the values",
    },
    "--single-line": {
        "action": "store_true",
        "help": "no value holds a line break, which spares large CSV files an extra pass",
    },
    "--only": {
        "nargs": "+",
        "choices": list(stages.STAGES),
        "help": "run just these stages",
    },
    "--target": {
        "default": profile_report.TARGET,
        "help": "the column that holds the class",
    },
    "--placeholder-labels": {
        "action": "store_true",
        "help": "learn from random stand-in labels instead of the target column",
    },
    "--export": {
        "required": True,
        "help": "the merged export that the stored table starts from",
    },
    "--verdicts": {
        "required": True,
        "help": "Parquet table or folder of fraud verdicts",
    },
    "--model": {"required": True, "help": "folder of a saved model"},
    "--method": {
        "choices": ["grid", "bayesian"],
        "default": "grid",
        "help": "how to search",
    },
    "--trees": {
        "type": int,
        "default": DEFAULT_CLASSIFIER_SETTINGS.trees,
        "help": "of a single classifier",
    },
    "--trials": {
        "type": int,
        "default": tuning.STACK_SEARCH.trials,
        "help": "if Bayesian",
    },
    "--before": {
        "help": "learn only from payments before this time, as yyyy-MM-dd HH:mm:ss"
    },
    "--history": {"required": True, "help": "the merged export of past payments"},
    "--live-from": {
        "required": True,
        "help": "when the past ends, as yyyy-MM-dd HH:mm:ss",
    },
    "--format": {
        "choices": ["parquet", "csv"],
        "default": "parquet",
        "help": "of arriving files",
    },
    "--files-per-batch": {
        "type": int,
        "help": "take at most this many files per batch",
    },
    "--interval": {
        "help": "keep running and look for files this often, such as '1 minute'"
    },
}
_EXPORT_OPTIONS = ("--infer", "--single-line")
_STREAM_OPTIONS = ("--format", "--files-per-batch", "--interval")


def run_all(spark: SparkSession, args: CliArgs) -> None:
    """Run the five stages from the merged export to the model exports, resuming if interrupted."""
    settings = modelling.ModelSettings(placeholder_labels=args.placeholder_labels)
    options = {"only": args.only, "strict": args.strict, "settings": settings}
    stages.run_stages(
        spark, args.input, args.output, **options, **_get_read_options(args)
    )


def run_preprocess(spark: SparkSession, args: CliArgs) -> None:
    """Fill missing values in the merged export and write it sorted by timestamp."""
    preprocess.run(
        spark, args.input, args.output, strict=args.strict, **_get_read_options(args)
    )


def run_spending_report(spark: SparkSession, args: CliArgs) -> None:
    """Report volume, amounts, top clients and large payments from the processed dataset."""
    spending_report.run(spark, args.input, args.output)


def run_features(spark: SparkSession, args: CliArgs) -> None:
    """Add client, merchant and calendar features to the processed dataset."""
    features.run(spark, args.input, args.output, strict=args.strict)


def run_profile(spark: SparkSession, args: CliArgs) -> None:
    """Profile every column of the feature dataset."""
    profile_df = profile_report.run(spark, args.input, args.output, target=args.target)
    _show_report(profile_df.orderBy("column_no"))


def run_modelling(spark: SparkSession, args: CliArgs) -> None:
    """Fit the trend, anomaly and fraud models on the feature dataset and export their results."""
    settings = modelling.ModelSettings(placeholder_labels=args.placeholder_labels)
    _show_report(modelling.run(spark, args.input, args.output, settings=settings))


def run_ingest(spark: SparkSession, args: CliArgs) -> None:
    """Ingest a directory of CSV files with differing headers, quarantining malformed records."""
    _show_report(ingest.run(spark, args.input, args.output))


def run_amend(spark: SparkSession, args: CliArgs) -> None:
    """Merge a Parquet batch of amendments into the stored transactions and their statistics."""
    export_df = preprocess.read_export(spark, args.export, **_get_read_options(args))
    amendments.run(export_df, spark.read.parquet(args.input), args.output)


def run_label(spark: SparkSession, args: CliArgs) -> None:
    """Label the merged export with the latest fraud verdicts."""
    export_df = _load_export(spark, args)
    labelling.label_transactions(
        export_df, spark.read.parquet(args.verdicts), args.output
    )


def run_import_labels(spark: SparkSession, args: CliArgs) -> None:
    """Convert a JSON object mapping transaction ids to verdicts into a label table."""
    labelling.import_label_file(spark, args.input, args.output)


def run_train(spark: SparkSession, args: CliArgs) -> None:
    """Train a fraud classifier on a merged export and the verdicts, and save it."""
    verdict_summary_df = summarize_verdicts(spark.read.parquet(args.verdicts))
    settings = replace(DEFAULT_CLASSIFIER_SETTINGS, trees=args.trees)
    later.train(
        _load_export(spark, args),
        verdict_summary_df,
        args.output,
        args.before,
        settings,
    )


def run_score(spark: SparkSession, args: CliArgs) -> None:
    """Score a merged export with a saved fraud classifier."""
    later.score(_load_export(spark, args), args.model, args.output)


def run_tune(spark: SparkSession, args: CliArgs) -> None:
    """Tune the classifier by grid search, or the stacked model by Bayesian search."""
    labelled_df = _load_labelled_rows(spark, args)
    if args.method == "grid":
        settings = replace(DEFAULT_CLASSIFIER_SETTINGS, trees=args.trees)
        _show_report(
            tuning.tune_classifier(labelled_df, args.output, settings=settings)
        )
    else:
        _show_report(
            tuning.tune_stack(
                labelled_df, args.output, tuning.StackSearch(trials=args.trials)
            )
        )


def run_explain(spark: SparkSession, args: CliArgs) -> None:
    """Fit the stacked fraud model on the feature dataset and rank features by importance."""
    _show_report(
        importance.explain_stack(_load_labelled_rows(spark, args), args.output).orderBy(
            "place"
        )
    )


def run_train_live(spark: SparkSession, args: CliArgs) -> None:
    """Train the model that stream-scores uses on a merged export, and save it."""
    recent.train_live_model(_load_export(spark, args), args.live_from, args.output)


def stream_preprocess(spark: SparkSession, args: CliArgs) -> None:
    """Clean transactions as their files arrive."""
    _run_streaming_job(
        cleaning.preprocess_job(
            _read_input_stream(spark, args), args.output, args.strict
        ),
        args,
    )


def stream_daily_volume(spark: SparkSession, args: CliArgs) -> None:
    """Incrementally update daily totals."""
    _run_streaming_job(
        totals.daily_volume_job(_read_input_stream(spark, args), args.output), args
    )


def stream_spending_stats(spark: SparkSession, args: CliArgs) -> None:
    """Incrementally update spending statistics per client and per merchant."""
    _run_streaming_job(
        totals.spending_stats_job(_read_input_stream(spark, args), args.output), args
    )


def stream_rolling_average(spark: SparkSession, args: CliArgs) -> None:
    """Incrementally update each client's rolling average over the last seven payments."""
    _run_streaming_job(
        recent.rolling_average_job(_read_input_stream(spark, args), args.output), args
    )


def stream_alerts(spark: SparkSession, args: CliArgs) -> None:
    """Raise an alert for each payment above the historical 99th percentile."""
    history_df = preprocess.read_export(spark, args.history, **_get_read_options(args))
    _run_streaming_job(
        alerts.alert_job(
            _read_input_stream(spark, args), args.output, history_df, args.live_from
        ),
        args,
    )


def stream_verdicts(spark: SparkSession, args: CliArgs) -> None:
    """Join the payment stream with the fraud verdict stream."""
    verdicts_df = read_file_stream(
        spark,
        args.verdicts,
        schemas.VERDICT_SCHEMA,
        files_per_batch=args.files_per_batch,
    )
    _run_streaming_job(
        verdicts.verdict_join_job(
            _read_input_stream(spark, args), verdicts_df, args.output
        ),
        args,
    )


def stream_scores(spark: SparkSession, args: CliArgs) -> None:
    """Score incoming payments with the model saved by train-live."""
    job = recent.fraud_scoring_job(
        _read_input_stream(spark, args), args.output, args.model, args.live_from
    )
    _run_streaming_job(job, args)


COMMANDS: dict[str, tuple[Callable[[SparkSession, CliArgs], None], Sequence[str]]] = {
    "all": (run_all, (*_EXPORT_OPTIONS, "--only", "--strict", "--placeholder-labels")),
    "preprocess": (run_preprocess, (*_EXPORT_OPTIONS, "--strict")),
    "spending-report": (run_spending_report, ()),
    "features": (run_features, ("--strict",)),
    "profile": (run_profile, ("--target",)),
    "modelling": (run_modelling, ("--placeholder-labels",)),
    "ingest": (run_ingest, ()),
    "amend": (run_amend, (*_EXPORT_OPTIONS, "--export")),
    "label": (run_label, (*_EXPORT_OPTIONS, "--verdicts")),
    "import-labels": (run_import_labels, ()),
    "train": (run_train, (*_EXPORT_OPTIONS, "--verdicts", "--before", "--trees")),
    "score": (run_score, (*_EXPORT_OPTIONS, "--model")),
    "tune": (run_tune, ("--method", "--trees", "--trials")),
    "explain": (run_explain, ()),
    "train-live": (run_train_live, (*_EXPORT_OPTIONS, "--live-from")),
    "stream-preprocess": (stream_preprocess, (*_STREAM_OPTIONS, "--strict")),
    "stream-daily-volume": (stream_daily_volume, _STREAM_OPTIONS),
    "stream-spending-stats": (stream_spending_stats, _STREAM_OPTIONS),
    "stream-rolling-average": (stream_rolling_average, _STREAM_OPTIONS),
    "stream-alerts": (
        stream_alerts,
        (*_STREAM_OPTIONS, *_EXPORT_OPTIONS, "--history", "--live-from"),
    ),
    "stream-verdicts": (stream_verdicts, (*_STREAM_OPTIONS, "--verdicts")),
    "stream-scores": (stream_scores, (*_STREAM_OPTIONS, "--model", "--live-from")),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subcommand for each entry in ``COMMANDS``."""
    parser = argparse.ArgumentParser(
        "txnlens", description="Analyse card payments on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument("input", help="file or folder to read")
        subparser.add_argument("output", help="folder to write")
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
        subparser.set_defaults(action=handler)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Exceptions propagate, so a failure exits with a non-zero status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("txnlens").setLevel(logging.INFO)
    args.action(build_session(f"txnlens {args.command}"), args)


def _show_report(report_df: DataFrame) -> None:
    report_df.show(100, truncate=False)


def _get_read_options(args: CliArgs) -> dict[str, bool]:
    return {"infer": args.infer, "multiline": not args.single_line}


def _load_export(spark: SparkSession, args: CliArgs) -> DataFrame:
    return preprocess.read_export(spark, args.input, **_get_read_options(args))


def _load_labelled_rows(spark: SparkSession, args: CliArgs) -> DataFrame:
    return add_target_label(
        materialize(read_model_features(spark, args.input), "model-rows")
    )


def _read_input_stream(spark: SparkSession, args: CliArgs) -> DataFrame:
    return read_file_stream(
        spark, args.input, file_format=args.format, files_per_batch=args.files_per_batch
    )


def _run_streaming_job(job: StreamJob, args: CliArgs) -> None:
    job.start(args.interval).awaitTermination()
