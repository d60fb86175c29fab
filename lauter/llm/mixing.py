"""Mix sources to target weights, allowing a document to belong to several sources.

Token counts are aggregated by membership pattern (a document's set of sources). A min-cost flow over these few
totals allocates each pattern's tokens to its sources. Each pattern's documents are then sampled in a seeded order,
in repeated passes, until the allocation is filled.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate, cycle

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_repeat,
    array_sort,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    get,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from lauter.files import materialize, scratch_folder
from lauter.llm.columns import WORD_PATTERN, let, unique_column_name, word_count
from lauter.llm.quotas import (
    MembershipPattern,
    Source,
    compute_capped_targets,
    min_cost_flow,
)
from lauter.operators.skew import Lookup, with_exclusive_prefix_sum
from lauter.schema import literal_table

ROWS_PER_BLOCK = 100_000
MIN_BLOCKS = 256


@dataclass(frozen=True)
class MixResult:
    """Every input row with its number of ``copies``, and each source's size and target in tokens.

    ``drawn_for`` lists, for each copy, the source whose quota it counts towards.
    """

    docs: DataFrame
    source_sizes: Mapping[Source, int]
    targets: Mapping[Source, float]

    def repeated(self) -> DataFrame:
        """Explode the mix into one row per copy, with that copy's source in ``drawn_for``."""
        return self.docs.withColumn("drawn_for", explode("drawn_for")).drop("copies")


@dataclass(frozen=True)
class SourceMixer:
    """Samples ``budget`` times the corpus's tokens, split by ``weights``, with up to ``max_repeats`` copies per document.

    Sources without a weight are ignored. Only one total per combination of weighted sources is collected to the driver.
    """

    weights: Mapping[Source, float]
    budget: float = 1.0
    max_repeats: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.budget, self.max_repeats, *self.weights.values()) < 0:
            raise ValueError("weights, budget and max_repeats cannot be negative")

    def __call__(
        self,
        docs: DataFrame,
        source_column: str = "source",
        id_column: str = "doc_id",
        text_column: str = "text",
        size: Column | None = None,
    ) -> MixResult:
        """Sample the documents. ``source_column`` holds a name or an array of names; ``size`` defaults to word count.

        Each quota boundary is accurate to within half a document. Null is treated as a regular source. Rows with zero
        or null size, or without a weighted source, get no copies. Rows with the same id, text and sources are sampled
        consecutively in arbitrary order, and a cutoff may fall between them. Apart from that order, the result depends
        on the seed and not on partitioning. Empty input yields no rows and zero targets. Other columns pass through.
        """
        pattern = self._pattern(docs, source_column)
        sample_key = xxhash64(lit(self.seed), id_column, text_column)
        has_size = col(text_column).rlike(WORD_PATTERN) if size is None else size > 0
        size = word_count(text_column) if size is None else size.cast("long")
        candidates_df = (
            docs.where(has_size)
            .select(pattern, sample_key, size)
            .toDF("pattern", "draw", "size")
        )
        with scratch_folder(docs.sparkSession) as scratch_dir:
            candidates_df = materialize(candidates_df, scratch_dir)
            totals = dict(
                sorted(
                    candidates_df.where(col("pattern") != "[]")
                    .groupBy("pattern")
                    .sum("size")
                    .collect()
                )
            )
            patterns = {key: tuple(json.loads(key)) for key in totals}
            source_sizes = dict.fromkeys(self.weights, 0)
            for key, sources in patterns.items():
                for source in sources:
                    source_sizes[source] += totals[key]
            targets = compute_capped_targets(
                source_sizes,
                self.weights,
                self.budget * sum(totals.values()),
                self.max_repeats,
            )
            quotas = {source: round(target) for source, target in targets.items()}
            flow = min_cost_flow(
                {patterns[key]: totals[key] for key in totals}, quotas, self.max_repeats
            )
            key_column, cutoffs_column, row_number_column = (
                unique_column_name(docs, name)
                for name in ("pattern", "stops", "number")
            )
            cutoff_lookup = Lookup.of(
                _compute_sampling_cutoffs(candidates_df, totals, patterns, flow).toDF(
                    key_column, cutoffs_column
                ),
                [key_column],
            )

        joined_df = cutoff_lookup.join(
            docs.withColumn(key_column, pattern), sample_key, "left"
        ).withColumn(row_number_column, lit(0))
        split_keys = F.filter(
            cutoffs_column, lambda cutoff: cutoff["last_rows"].isNotNull()
        )["last_draw"]
        if not cutoff_lookup.rows.where(F.size(split_keys) > 0).isEmpty():
            needs_tiebreak = coalesce(
                has_size & array_contains(split_keys, sample_key), lit(False)
            )
            numbered_df = _with_group_row_number(
                joined_df.where(needs_tiebreak),
                struct(key_column, sample_key),
                row_number_column,
            )
            joined_df = joined_df.where(~needs_tiebreak).union(numbered_df)
        copy_sources = when(
            has_size,
            _assign_copy_sources(
                col(cutoffs_column), sample_key, col(row_number_column)
            ),
        )
        assigned_df = joined_df.withColumn(
            "drawn_for", coalesce(copy_sources, array())
        ).drop(key_column, cutoffs_column, row_number_column)
        return MixResult(
            assigned_df.withColumn("copies", F.size("drawn_for")), source_sizes, targets
        )

    def _pattern(self, docs: DataFrame, source_column: str) -> Column:
        """Return each document's weighted sources as a sorted JSON array."""
        is_array = isinstance(docs.schema[source_column].dataType, ArrayType)
        doc_sources = (
            coalesce(source_column, array(lit(None)))
            if is_array
            else array(source_column)
        )
        source_names = [source for source in self.weights if source is not None]
        weighted_sources = F.filter(
            doc_sources.cast("array<string>"),
            lambda source: source.isin(source_names)
            | (source.isNull() & (None in self.weights)),
        )
        return to_json(array_sort(array_distinct(weighted_sources)))


def assign_weights_round_robin(
    docs: DataFrame, weights: Sequence[float], source_column: str = "source"
) -> dict[Source, float]:
    """Assign the weights round-robin to the sources, sorted by code point with null last."""
    sources = [
        row[0]
        for row in docs.select(col(source_column).cast("string")).distinct().collect()
    ]
    return dict(
        zip(
            sorted(sources, key=lambda source: (source is None, source)), cycle(weights)
        )
    )


def _compute_sampling_cutoffs(
    candidates_df: DataFrame,
    totals: Mapping[str, int],
    patterns: Mapping[str, MembershipPattern],
    flow: Mapping[MembershipPattern, Mapping[Source, int]],
) -> DataFrame:
    """Compute each source's cumulative cutoff per pattern: a number of full ``passes``, then rows up to ``last_draw``.

    If several rows share that sample key and only some are sampled, ``last_rows`` holds the number sampled.
    """
    rows = [
        (key, source_index, source, *divmod(cumulative_tokens, totals[key]))
        for key, sources in patterns.items()
        for source_index, (source, cumulative_tokens) in enumerate(
            zip(sources, accumulate(flow[sources].values()))
        )
    ]
    allocations_df = literal_table(
        candidates_df.sparkSession,
        "pattern string, turn int, source string, passes int, rest long",
        rows,
    )
    n_blocks = max(MIN_BLOCKS, candidates_df.count() // ROWS_PER_BLOCK)
    grouped_df = candidates_df.groupBy("pattern", "draw").agg(
        F.sum("size").alias("size"), count("*").alias("rows")
    )
    cumulative_df = with_exclusive_prefix_sum(
        grouped_df, ["pattern"], "draw", "size", "before", 2**64 // n_blocks
    )
    # A row is sampled if more than half of its tokens fall before the cutoff.
    n_sampled = ceil((col("rest") - col("before")) / (col("size") / col("rows")) - 0.5)
    return (
        Lookup.of(allocations_df, ["pattern"])
        .join(cumulative_df, "draw")
        .groupBy("pattern", "turn", "source", "passes")
        .agg(
            F.max(when(n_sampled > 0, col("draw"))).alias("last_draw"),
            F.max(when(n_sampled.between(1, col("rows") - 1), n_sampled)).alias(
                "last_rows"
            ),
        )
        .groupBy("pattern")
        .agg(
            sort_array(
                collect_list(
                    struct("turn", "source", "passes", "last_draw", "last_rows")
                )
            )
        )
    )


def _with_group_row_number(
    df: DataFrame, group_key: Column, output_column: str
) -> DataFrame:
    """Add a zero-based row number within each group, using a blockwise prefix sum.

    Rows are materialized first because only their generated ids distinguish them.
    """
    indexed_df = df.select(
        struct("*"), group_key, monotonically_increasing_id(), lit(1)
    )
    numbered_df = with_exclusive_prefix_sum(
        materialize(indexed_df.toDF("row", "lot", "place", "one")),
        ["lot"],
        "place",
        "one",
        "number",
    )
    return numbered_df.select(
        col("row").withField(output_column, col("number")).alias("row")
    ).select("row.*")


def _assign_copy_sources(
    cutoffs: Column, sample_key: Column, row_number: Column
) -> Column:
    """Return the source of each sampled copy of a row. ``row_number`` breaks ties on ``sample_key``."""

    def expand_sources(cumulative_copies: Column) -> Column:
        def repeat_source(cutoff: Column, i: Column) -> Column:
            return array_repeat(
                cutoff["source"],
                cumulative_copies[i] - coalesce(get(cumulative_copies, i - 1), lit(0)),
            )

        return flatten(transform(cutoffs, repeat_source))

    def count_copies_before(cutoff: Column) -> Column:
        exceeds_row_limit = (sample_key == cutoff["last_draw"]) & (
            row_number >= cutoff["last_rows"]
        )
        return cutoff["passes"] + when(exceeds_row_limit, 0).when(
            sample_key <= cutoff["last_draw"], 1
        ).otherwise(0)

    return let(transform(cutoffs, count_copies_before), expand_sources)
