"""Clean, cluster and classify tweets with Spark."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from textsignal.defaults import CLUSTER_COUNT, MAX_JSON_FILES, SEED
from textsignal.jobs import (
    clustering,
    evaluation,
    handover,
    intake,
    selection,
    training,
)
from textsignal.jobs.inputs import (
    ByPosition,
    Source,
    load_cleaned_tweets,
    load_labelled_corpus,
)
from textsignal.operators.classifiers import fit_logistic
from textsignal.operators.kmeans import Start, fit_cluster_model
from textsignal.operators.metrics import classification_report
from textsignal.operators.penalised import fit_penalised, fit_svm
from textsignal.operators.validation import select_corpus, select_labeled
from textsignal.plans.catalog import discover_queries
from textsignal.plans.views import CORPUS_LABELS
from textsignal.sources import model_store
from textsignal.sources.folders import (
    materialize,
    require_paths_absent,
    scratch_scope,
    write_table,
)
from textsignal.sources.json_lines import (
    json_schema,
    read_json_table,
    require_fields,
    with_tweet_ids,
    write_json_lines,
)
from textsignal.sources.tables import SCHEMAS, spread
from textsignal.streaming import centres, labelling, monitoring
from textsignal.streaming.runner import read_file_stream
from textsignal.streaming.training import load_latest_classifier, start_training

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], DataFrame | None]

CLASSIFIERS = {"logistic": fit_logistic, "penalised": fit_penalised, "svm": fit_svm}
KEYED_TABLES = {
    "labels": clustering.cluster_label_table,
    "sentiment": monitoring.hourly_sentiment_table,
    "metrics": monitoring.daily_metrics_table,
}
MAX_DISPLAY_ROWS = 40

ARGUMENTS = {
    "tweets": {"help": "raw tweets, with the text in the field tweets"},
    "corpus": {"help": "labelled corpus, with the fields label_a, label_b and tweets"},
    "clustered": {"help": "test corpus, with the fields label and tweets"},
    "files": {"help": "JSON Lines file or folder"},
    "inbox": {"help": "folder to watch for new files"},
    "model": {"help": "model file"},
    "output": {"help": "new folder for the result"},
    "quarantine": {"help": "new folder for the refused lines"},
    "folder": {"help": "folder for results and progress; name it again to go on"},
    "table": {
        "choices": list(KEYED_TABLES),
        "help": "that of upsert-labels, stream-sentiment or stream-metrics",
    },
    "name": {"help": "query name; the command queries lists them"},
    "data_dir": {"help": "folder of Parquet tables"},
    "--format": {
        "choices": ["json", "parquet"],
        "default": "json",
        "help": "file format (default: json)",
    },
    "--by-position": {
        "action": "store_true",
        "help": "whatever their names, take a corpus's first fields as its labels and the next as its text",
    },
    "--label": {
        "choices": CORPUS_LABELS,
        "default": "label_a",
        "help": "label to learn (default: label_a)",
    },
    "--classifier": {
        "choices": list(CLASSIFIERS),
        "default": "logistic",
        "help": "(default: logistic)",
    },
    "--clusters": {
        "type": int,
        "default": CLUSTER_COUNT,
        "help": "(default: %(default)s)",
    },
    "--seed": {"type": int, "default": SEED, "help": "(default: %(default)s)"},
    "--max-files": {
        "type": lambda value: int(value) or None,
        "default": MAX_JSON_FILES,
        "help": "most JSON Lines files to write, or 0 for one per task (default: %(default)s)",
    },
    "--rejects": {"help": "new folder for unusable rows and their reasons"},
    "--every": {
        "help": "keep running at this interval, such as '1 minute' (default: stop when caught up)"
    },
    "--state-partitions": {
        "type": int,
        "help": "partitions of the stream's state, fixed at its first start",
    },
    "--save": {"help": "new file for the model as it stands when the stream stops"},
    "--output": {
        "help": "write the result to this new Parquet folder instead of showing its first rows"
    },
}

_COMMANDS: list[tuple[Command, tuple[str, ...]]] = []


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected command and show the DataFrame it returns, if any."""
    parser = argparse.ArgumentParser(prog="textsignal", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, argument_names in _COMMANDS:
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"),
            help=handler.__doc__,
            description=handler.__doc__,
        )
        subparser.set_defaults(run=handler)
        for name in argument_names:
            subparser.add_argument(name, **ARGUMENTS[name])
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("textsignal").getOrCreate()
    try:
        with scratch_scope(spark):
            report_df = args.run(spark, args)
            if report_df is not None:
                report_df.show(MAX_DISPLAY_ROWS, truncate=80)
    except (AnalysisException, ArithmeticError, FileExistsError, ValueError) as error:
        raise SystemExit(f"textsignal: {error}") from error


def _register_command(*argument_names: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS.append((handler, argument_names))
        return handler

    return register


@_register_command(
    "tweets", "output", "--format", "--rejects", "--clusters", "--seed", "--max-files"
)
def cluster_tweets(spark: SparkSession, args: Arguments) -> None:
    """Clean and cluster raw tweets, and write each text with its cluster as JSON Lines."""
    tweets_df = _read_input(spark, args, args.tweets, "raw_tweets")
    config = Start(args.clusters, args.seed)
    clustering.cluster_label_tweets(
        spark, tweets_df, args.output, args.rejects, config, args.max_files
    )


@_register_command(
    "corpus", "output", "--format", "--by-position", "--rejects", "--clusters", "--seed"
)
def cluster_corpus(spark: SparkSession, args: Arguments) -> None:
    """Cluster the corpus on word features, and write each row's cluster and label."""
    require_paths_absent(spark, args.output)
    corpus = _load_corpus(spark, args)
    config = Start(args.clusters, args.seed)
    write_table(
        clustering.cluster_corpus_words(spark, corpus, args.rejects, config),
        args.output,
    )


@_register_command("tweets", "--format", "--rejects")
def pseudo_label_report(spark: SparkSession, args: Arguments) -> DataFrame:
    """Cluster raw tweets, and evaluate a word classifier trained on the clusters as pseudo-labels."""
    tweets_df = _read_input(spark, args, args.tweets, "raw_tweets")
    return evaluation.pseudo_label_report(spark, tweets_df, args.rejects).orderBy(
        "scope"
    )


@_register_command(
    "corpus", "--format", "--by-position", "--rejects", "--label", "--classifier"
)
def sentiment_report(spark: SparkSession, args: Arguments) -> DataFrame:
    """Train a classifier on the corpus's training split, and report metrics on the test split."""
    corpus = _load_corpus(spark, args)
    fit_fn = CLASSIFIERS[args.classifier]
    return evaluation.evaluate_sentiment(
        spark, corpus, args.label, args.rejects, fit_fn
    ).orderBy("scope")


@_register_command(
    "corpus", "clustered", "--format", "--by-position", "--rejects", "--label"
)
def cross_corpus_report(spark: SparkSession, args: Arguments) -> DataFrame:
    """Train a classifier on the corpus, and evaluate it against the cluster labels of a second corpus."""
    corpus = _load_corpus(spark, args)
    test_corpus = _load_test_corpus(spark, args)
    predictions_df = evaluation.predict_cross_corpus(
        spark, corpus, test_corpus, args.label, args.rejects
    )
    return classification_report(predictions_df).orderBy("scope")


@_register_command("corpus", "clustered", "quarantine")
def evaluate_by_position(spark: SparkSession, args: Arguments) -> DataFrame:
    """Parse both corpora strictly by field position, and evaluate one classifier per label column of the first."""
    report_df = evaluation.evaluate_by_position(
        spark, args.corpus, args.clustered, args.quarantine
    )
    return report_df.orderBy("label_pos", "scope")


@_register_command("corpus", "--format", "--by-position", "--rejects")
def compare_label_sources(spark: SparkSession, args: Arguments) -> DataFrame:
    """Compare classifiers trained on annotator, lexicon and cluster labels."""
    return selection.compare_label_sources(
        spark, _load_corpus(spark, args), args.rejects
    )


@_register_command(
    "corpus", "model", "folder", "--format", "--by-position", "--rejects", "--label"
)
def retrain(spark: SparkSession, args: Arguments) -> DataFrame:
    """Train a challenger to a saved classifier, and publish the better one as the next model version in a folder."""
    champion_models = {args.label: model_store.load_linear_model(spark, args.model)}
    return selection.retrain_and_promote(
        spark, _load_corpus(spark, args), champion_models, args.folder, args.rejects
    )


@_register_command("tweets", "corpus", "folder", "--max-files")
def files_to_cross_report(spark: SparkSession, args: Arguments) -> DataFrame:
    """Ingest both inputs with strict validation, cluster the tweets, and evaluate the corpus classifier on them."""
    report_df = handover.run_cross_corpus_pipeline(
        spark, args.tweets, args.corpus, args.folder, args.max_files
    )
    return report_df.orderBy("scope")


@_register_command("files", "output", "quarantine")
def ingest_tweets(spark: SparkSession, args: Arguments) -> DataFrame:
    """Ingest raw tweet files into a table, and quarantine invalid lines."""
    return (
        intake.ingest_tweets(spark, args.files, args.output, args.quarantine)
        .groupBy("status")
        .count()
    )


@_register_command("files", "output", "quarantine")
def ingest_corpus(spark: SparkSession, args: Arguments) -> DataFrame:
    """Ingest corpus files with unknown field names into a table, and quarantine invalid lines."""
    return (
        intake.ingest_corpus(spark, args.files, args.output, args.quarantine)
        .groupBy("status")
        .count()
    )


@_register_command("tweets", "model", "--format", "--rejects", "--clusters", "--seed")
def fit_centres(spark: SparkSession, args: Arguments) -> None:
    """Fit k-means centres on the trigram features of raw tweets, and save them as a new model file."""
    require_paths_absent(spark, args.model)
    cleaned_df = load_cleaned_tweets(
        spark, _read_input(spark, args, args.tweets, "raw_tweets"), args.rejects
    )
    model = fit_cluster_model(
        materialize(cleaned_df, "cleaned"), "trigram", Start(args.clusters, args.seed)
    )
    model_store.save_cluster_model(spark, model, args.model)


@_register_command("tweets", "model", "folder", "--format")
def upsert_labels(spark: SparkSession, args: Arguments) -> None:
    """Label a batch of raw tweets with a saved cluster model, and upsert it into the label table."""
    table = clustering.cluster_label_table(spark, args.folder)
    batch_df = _read_input(spark, args, args.tweets, "raw_tweets")
    clustering.upsert_cluster_labels(
        table, batch_df, model_store.load_cluster_model(spark, args.model)
    )


@_register_command(
    "corpus",
    "model",
    "--format",
    "--by-position",
    "--rejects",
    "--label",
    "--classifier",
)
def train(spark: SparkSession, args: Arguments) -> None:
    """Train a sentiment classifier on the whole corpus, and save it as a new model file."""
    require_paths_absent(spark, args.model)
    train_df = load_labelled_corpus(
        spark, _load_corpus(spark, args), args.label, args.rejects
    )
    model_store.save_linear_model(
        spark, training.train(train_df, fit=CLASSIFIERS[args.classifier]), args.model
    )


@_register_command("tweets", "model", "output", "--format", "--rejects")
def score(spark: SparkSession, args: Arguments) -> None:
    """Score raw tweets with a saved classifier, and write each predicted class and its probability."""
    tweets_df = _read_input(spark, args, args.tweets, "raw_tweets")
    model = model_store.load_linear_model(spark, args.model)
    training.score_tweets(spark, tweets_df, model, args.output, args.rejects)


@_register_command("tweets", "model", "output", "--format", "--rejects")
def explain(spark: SparkSession, args: Arguments) -> None:
    """Write each raw tweet's predicted class with the words that contribute positively and negatively to it."""
    require_paths_absent(spark, args.output)
    cleaned_df = load_cleaned_tweets(
        spark, _read_input(spark, args, args.tweets, "raw_tweets"), args.rejects
    )
    write_table(
        model_store.load_linear_model(spark, args.model).explain(cleaned_df),
        args.output,
    )


@_register_command("table", "folder", "output", "--format")
def export(spark: SparkSession, args: Arguments) -> None:
    """Export the current snapshot of a table maintained by batch or streaming upserts."""
    require_paths_absent(spark, args.output)
    snapshot_df = KEYED_TABLES[args.table](spark, args.folder).read()
    if not snapshot_df.inputFiles():
        raise ValueError(f"{args.folder} holds no rows of the {args.table} table")
    if args.format == "json":
        write_json_lines(snapshot_df, args.output, max_files=None)
    else:
        write_table(snapshot_df, args.output)


@_register_command("inbox", "folder", "--every")
def stream_clean(spark: SparkSession, args: Arguments) -> None:
    """Clean tweets from a stream of JSON Lines files, and quarantine invalid lines."""
    labelling.start_cleaning(
        spark, args.inbox, args.folder, args.every
    ).awaitTermination()


@_register_command("inbox", "model", "folder", "--format", "--every")
def stream_labels(spark: SparkSession, args: Arguments) -> None:
    """Label a stream of raw tweets with a saved cluster model."""
    tweets_df = _read_input_stream(spark, args, "raw_tweets")
    model = model_store.load_cluster_model(spark, args.model)
    labelling.start_cluster_labelling(
        tweets_df, model, args.folder, args.every
    ).awaitTermination()


@_register_command("inbox", "model", "folder", "--format", "--every", "--save")
def stream_centres(spark: SparkSession, args: Arguments) -> None:
    """Incrementally update saved cluster centres from a stream of raw tweets, one day at a time."""
    tweets_df = _read_input_stream(spark, args, "raw_tweets")
    model = model_store.load_cluster_model(spark, args.model)
    centres.start_centre_updates(
        tweets_df, model, args.folder, args.every
    ).awaitTermination()
    if args.save:
        updated_model, _ = centres.load_current_centres(spark, args.folder, model)
        model_store.save_cluster_model(spark, updated_model, args.save)


@_register_command(
    "inbox", "model", "folder", "--format", "--every", "--state-partitions"
)
def stream_sentiment(spark: SparkSession, args: Arguments) -> DataFrame:
    """Score a stream of raw tweets with a saved classifier, and maintain hourly sentiment counts."""
    tweets_df = _read_input_stream(spark, args, "raw_tweets")
    model = model_store.load_linear_model(spark, args.model)
    monitoring.start_hourly_sentiment(
        tweets_df, model, args.folder, args.every, args.state_partitions
    ).awaitTermination()
    return (
        monitoring.hourly_sentiment_table(spark, args.folder)
        .read()
        .orderBy("hour_start", ascending=False)
    )


@_register_command("inbox", "folder", "--format", "--every", "--state-partitions")
def stream_metrics(spark: SparkSession, args: Arguments) -> DataFrame:
    """Maintain daily metrics for each classifier run from a stream of audited predictions."""
    audits_df = _read_input_stream(spark, args, "scored_tweets")
    monitoring.start_daily_metrics(
        audits_df, args.folder, args.every, args.state_partitions
    ).awaitTermination()
    return (
        monitoring.daily_metrics_table(spark, args.folder)
        .read()
        .orderBy("scored_on", ascending=False)
    )


@_register_command("inbox", "folder", "--format", "--every", "--label", "--save")
def stream_training(spark: SparkSession, args: Arguments) -> None:
    """Incrementally train a sentiment classifier on a stream of labelled tweets."""
    start_training(
        _read_input_stream(spark, args, "labeled_tweets"),
        args.folder,
        args.every,
        args.label,
    ).awaitTermination()
    if args.save:
        model_store.save_linear_model(
            spark, load_latest_classifier(spark, args.folder), args.save
        )


@_register_command("name", "data_dir", "--output")
def query(spark: SparkSession, args: Arguments) -> DataFrame | None:
    """Run a named query over a folder of tables."""
    queries = discover_queries()
    if args.name not in queries:
        raise ValueError(
            f"there is no query {args.name}; the command queries lists them"
        )
    require_paths_absent(spark, args.output)
    result_df = queries[args.name](spark, args.data_dir)
    if args.output is None:
        return result_df
    write_table(result_df, args.output)
    return None


@_register_command()
def queries(spark: SparkSession, args: Arguments) -> None:
    """List the named queries."""
    for name, query_fn in sorted(discover_queries().items()):
        print(f"{name}: {inspect.getdoc(query_fn).splitlines()[0]}")


def _read_input(
    spark: SparkSession,
    args: Arguments,
    path: str,
    table: str,
    label_cols: Sequence[str] = (),
) -> DataFrame:
    is_json = args.format == "json"
    df = (
        read_json_table(spark, path, table)
        if is_json
        else spark.read.schema(SCHEMAS[table]).parquet(path)
    )
    require_fields(df, [*label_cols, "tweets"], path)
    return spread(df)


def _load_corpus(spark: SparkSession, args: Arguments) -> Source:
    if not args.by_position:
        return _read_input(
            spark,
            args,
            args.corpus,
            "labeled_tweets",
            [getattr(args, "label", "label_a")],
        )
    return (
        ByPosition(args.corpus)
        if args.format == "json"
        else select_corpus(spread(spark.read.parquet(args.corpus)))
    )


def _load_test_corpus(spark: SparkSession, args: Arguments) -> Source:
    path = args.clustered
    if not args.by_position:
        return _read_input(spark, args, path, "clustered_tweets", ["label"])
    return (
        ByPosition(path)
        if args.format == "json"
        else select_labeled(spread(spark.read.parquet(path)), 0, 1)
    )


def _read_input_stream(spark: SparkSession, args: Arguments, table: str) -> DataFrame:
    if args.format == "json":
        return with_tweet_ids(
            read_file_stream(spark, args.inbox, json_schema(table), "json")
        )
    return read_file_stream(spark, args.inbox, SCHEMAS[table])
