"""Licence detection by the Dice coefficient of word bigrams between passages and templates, using Spark built-ins.

Each line, each paragraph and the full text is a passage, so one-line notices, headers and licence files are all
detected. Sets of sizes a and b have a coefficient of at most 2 min(a, b) / (a + b). This bounds the sizes at which a
passage can match a template, so passages and candidate templates are pruned by size before any overlap is computed.

A licence embedded in a longer line or paragraph is detected with a window of the same word count as the template,
aligned on an anchor: a bigram that occurs exactly once in the template.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskpulse.llm.corpus import text_or_empty
from deskpulse.llm.license_templates import standard_templates
from deskpulse.llm.tasks import spread
from deskpulse.operators.joins import join_null_safe
from deskpulse.sources.workspace import new_scratch_path, write_with_metrics

_WORD = r"[\p{L}\p{N}]+"
# A line without words, such as a bare comment marker, ends a paragraph just like a blank line.
_PARAGRAPH_SEPARATOR = r"\n[^\p{L}\p{N}\n]*\n"
_MAX_BROADCAST_BIGRAMS = 2**20


def build_template_table(spark: SparkSession) -> DataFrame:
    """Return the standard templates as a DataFrame with license and text columns."""
    license_ids, texts = (F.lit(list(column)) for column in zip(*standard_templates()))
    return (
        spark.range(1, numPartitions=1)
        .select(F.inline(F.arrays_zip(license_ids, texts)))
        .toDF("license", "text")
    )


def scan_licenses(
    documents: DataFrame, templates: DataFrame | None = None, least_pct: int = 80
) -> DataFrame:
    """Return each row's doc_id, best-match license and dice (null if unmatched), and all matched licenses, sorted.

    Texts are lowercased and tokenized into runs of letters and digits. A passage matches the template with the highest
    Dice coefficient, provided it is at least `least_pct` percent. Ties are broken by larger overlap, then by licence
    name. `templates` has the columns license and text, and defaults to the result of `build_template_table`.

    A window must strictly exceed `least_pct`, because "This work is licensed under" alone scores 80% against a notice.
    Within a window, bigrams absent from the template count once per occurrence. When matching windows overlap, the one
    sharing the most bigrams with its template is kept, so a licence is not mistaken for a shorter one it contains.

    Texts are never truncated. Texts and templates that are null or have fewer than two words never match, nor do
    templates with a null license. Rows sharing a doc_id, including a null one, each get their combined matches.
    Other columns are ignored, and empty input produces an empty result.
    """
    if not 0 < least_pct <= 100:
        raise ValueError("least_pct must be from 1 to 100")
    spark = documents.sparkSession
    index, index_metrics = write_with_metrics(
        _build_template_index(
            build_template_table(spark) if templates is None else templates, least_pct
        ),
        new_scratch_path(spark, "license-templates"),
        n_bigrams=F.count("*"),
        least=F.zeroifnull(F.min("least")),
        most=F.zeroifnull(F.max("most")),
    )
    text = F.col("text")
    passages = F.array_distinct(
        F.concat(
            F.split(text, "\n"), F.split(text, _PARAGRAPH_SEPARATOR), F.array(text)
        )
    )
    bigrams = (
        spread(documents.select("doc_id", text_or_empty()))
        .withColumn("text", F.lower(text))
        .select("doc_id", F.explode_outer(_bigram_sets(passages)).alias("bigrams"))
        .filter(
            F.size("bigrams").between(index_metrics["least"], index_metrics["most"])
        )
        .select(
            "doc_id",
            F.xxhash64("bigrams").alias("passage"),
            F.size("bigrams").alias("size"),
            "bigrams",
        )
        .withColumn("bigram", F.explode("bigrams"))
    )
    if index_metrics["n_bigrams"] <= _MAX_BROADCAST_BIGRAMS:
        index = F.broadcast(index)
    passage_matches = (
        bigrams.join(index, "bigram")
        .filter(F.col("size").between(F.col("least"), F.col("most")))
        .repartition("doc_id")
        .groupBy("doc_id", "passage", "size", "license", "template", "template_size")
        .agg(F.count_distinct("bigram").alias("overlap"))
        .filter(
            200 * F.col("overlap")
            >= least_pct * (F.col("size") + F.col("template_size"))
        )
        .groupBy("doc_id", "passage")
        .agg(F.min(_match_struct()).alias("best"))
    )
    matches = (
        passage_matches.select("doc_id", "best")
        .union(_find_window_matches(documents, index, least_pct))
        .groupBy("doc_id")
        .agg(
            F.min("best").alias("best"),
            F.sort_array(F.collect_set("best.license")).alias("licenses"),
        )
    )
    return join_null_safe(documents.select("doc_id"), matches, ["doc_id"]).select(
        "doc_id",
        "best.license",
        "best.dice",
        F.coalesce("licenses", F.array()).alias("licenses"),
    )


def _match_struct() -> Column:
    """Build a struct of a match's license and dice that sorts the best match first."""
    dice = 2 * F.col("overlap") / (F.col("size") + F.col("template_size"))
    return F.struct(
        (-dice).alias("rank"), -F.col("overlap"), "license", dice.alias("dice")
    )


def _find_window_matches(
    documents: DataFrame, index: DataFrame, least_pct: int
) -> DataFrame:
    """Return doc_id and the `best` match for each group of overlapping matching windows.

    Only hits (bigrams present in a template) are shuffled. They are grouped into overlapping blocks of twice the
    template length, each containing all windows that start in its first half, so the cost is linear in text length.
    """
    text_keys = ("doc_id", "digest")
    block = F.expr("place div length")
    windows = (
        spread(documents.select("doc_id", text_or_empty()))
        .select("doc_id", F.xxhash64("text").alias("digest"), "text")
        .select(
            *text_keys,
            F.posexplode(_bigram_list(F.lower("text"))).alias("place", "bigram"),
        )
        .join(index, "bigram")
        .repartition("doc_id")
        .withColumn("block", F.explode(F.array(block - 1, block)))
        .groupBy(
            *text_keys,
            "license",
            "template",
            "template_size",
            "least",
            "length",
            "block",
        )
        .agg(
            F.collect_set(F.struct("place", "bigram")).alias("hits"),
            F.collect_set(F.col("place") - F.col("anchor")).alias("starts"),
        )
        .filter(F.size("hits") >= F.col("least"))
        .withColumn("start", F.explode("starts"))
        .filter(F.floor(F.col("start") / F.col("length")) == F.col("block"))
        .withColumn(
            "hits",
            F.expr(
                "filter(hits, hit -> hit.place >= start AND hit.place < start + length)"
            ),
        )
        .withColumn("overlap", F.size(F.array_distinct("hits.bigram")).cast("long"))
        .withColumn("size", F.col("overlap") + F.col("length") - F.size("hits"))
        .filter(
            200 * F.col("overlap")
            > least_pct * (F.col("size") + F.col("template_size"))
        )
        .withColumns(
            {"first": F.array_min("hits.place"), "last": F.array_max("hits.place")}
        )
    )
    window_spec = Window.partitionBy(*text_keys).orderBy("first")
    max_previous_end = F.max("last").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        windows.withColumn("is_apart", F.col("first") > max_previous_end)
        .withColumn("stretch", F.count_if("is_apart").over(window_spec))
        .groupBy(*text_keys, "stretch")
        .agg(
            F.min(F.struct(-F.col("overlap"), _match_struct().alias("best"))).alias(
                "longest"
            )
        )
        .select("doc_id", "longest.best")
    )


def _build_template_index(templates: DataFrame, least_pct: int) -> DataFrame:
    """Build an inverted index with one row per template and bigram, including the size bounds of a matching passage.

    `length` is the template's bigram count including duplicates. `anchor` is the bigram's position if it occurs once.
    """
    return (
        templates.filter(F.col("license").isNotNull())
        .select("license", _bigram_list(F.lower(text_or_empty())).alias("bigrams"))
        .selectExpr(
            "license",
            "xxhash64(bigrams) AS template",
            "bigint(size(array_distinct(bigrams))) AS template_size",
            "size(bigrams) AS length",
            "posexplode(bigrams) AS (place, bigram)",
        )
        .groupBy("license", "template", "template_size", "length", "bigram")
        .agg(F.when(F.min("place") == F.max("place"), F.min("place")).alias("anchor"))
        .selectExpr(
            "*",
            f"(template_size * {least_pct} + {199 - least_pct}) div {200 - least_pct} AS least",
            f"template_size * {200 - least_pct} div {least_pct} AS most",
        )
    )


def _bigram_list(text: Column) -> Column:
    """Return the hashes of a text's word bigrams, in order."""

    def hash_bigrams(words: Column) -> Column:
        count = F.greatest(F.size(words) - 1, F.lit(0))
        return F.zip_with(
            F.slice(words, 1, count),
            F.slice(words, 2, count),
            lambda x, y: F.xxhash64(x, y),
        )

    # Wrap the words in a single-element array so the regex is evaluated only once.
    return F.transform(
        F.array(F.regexp_extract_all(text, F.lit(_WORD), 0)), hash_bigrams
    )[0]


def _bigram_sets(texts: Column) -> Column:
    """Return the distinct word bigram hashes of each text in an array."""
    return F.transform(texts, lambda text: F.array_distinct(_bigram_list(text)))
