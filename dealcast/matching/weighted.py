"""Weighted name similarity join, using equi-joins to find every pair that scores at least 90.

Let r(x, y) = 200 * longest common subsequence length / combined length. If the longer key is less
than 1.5 times the length of the shorter, the score is the maximum of

* r of the keys, which tolerates typos;
* 0.95 * r of their sorted tokens, which ignores token order;
* 0.95 * r of any two of S, S + A and S + B, where S is the shared distinct tokens and A and B are
  each side's remaining tokens, which tolerates extra tokens.

For length ratios from 1.5 to 8, the score is 90 if one key is a substring of the other.
"""

from collections.abc import Callable
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    arrow_udf,
    ceil,
    col,
    concat_ws,
    count,
    explode,
    expr,
    greatest,
    least,
    length,
    lit,
    sort_array,
    split,
    xxhash64,
)

from dealcast.functions.columns import union_all
from dealcast.matching.edit_join import (
    BLOCK_SIZE,
    CUTOFF,
    PieceIndex,
    Tolerance,
    deduplicate_matches,
    tie_breaker_columns,
)
from dealcast.operators.keyed import (
    broadcast_if_small,
    explode_salts,
    is_broadcastable,
    measured,
    assign_salt,
    size_of,
)
from dealcast.runtime import (
    run_concurrently,
    materialize,
    register_pickle_by_value,
    get_shuffle_parallelism,
)

register_pickle_by_value(__name__)

# r >= 90 allows 1/10 of the combined length to be unmatched; 0.95 * r >= 90 allows 1/19.
_FULL_TEXT_TOLERANCE = Tolerance(Fraction(1, 10), substitutions=False)
_TOKEN_TOLERANCE = Tolerance(Fraction(1, 19), substitutions=False)

_SIMILAR_LENGTHS_SQL = (
    "2 * length(key) < 3 * length(partner) AND 2 * length(partner) < 3 * length(key)"
)

# Substring search looks up a name by its anchor: the hash of its longest prefix of these lengths.
_ANCHOR_LENGTHS = (1, 3, 8)

# Bloom filter of anchors, stored as a bounded-size table. Each anchor sets three bits in one cell.
_BLOOM_CELLS = 1 << 20
_BLOOM_BYTES = 32 * _BLOOM_CELLS
_BLOOM_CELL_SQL = f"pmod(anchor, {_BLOOM_CELLS}) AS cell"
_BLOOM_MASK_SQL = " | ".join(
    f"shiftleft(1L, int(shiftright(anchor, {shift}) & 63))" for shift in (40, 46, 52)
)

Transform = Callable[[DataFrame], DataFrame]


def weighted_pairs(
    left: DataFrame,
    right: DataFrame,
    cutoff: int = CUTOFF,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return (key, partner, score) for all `left` and `right` key pairs scoring at least `cutoff`.

    Matches per key grow with the number of names. If `right` has a `precedence` column, only each
    key's best match is returned, with ties broken by precedence.
    """
    if not CUTOFF <= cutoff <= 100:
        raise ValueError(f"The cutoff must lie between {CUTOFF} and 100, not {cutoff}")
    index = _Index.of(right, left.select("key").union(right.select("key")), block_size)
    return index.pairs(left, keep=materialize).filter(f"score >= {cutoff}")


def prepare_weighted_search(
    right: DataFrame, block_size: int = BLOCK_SIZE
) -> Transform:
    """Return a reusable `weighted_pairs` search for matching many small batches against `right`.

    The indexes of `right` are materialized up front. A batch that is small enough is then
    broadcast, so `right` is not planned or shuffled again and no files are written.
    """
    return partial(_Index.of(right, right, block_size).stored().pairs, bring=measured)


def _identity(df: DataFrame) -> DataFrame:
    return df


class _TokenIndex(NamedTuple):
    """Inverted token index for one join side: probe tokens (`asked`) and postings (`offered`).

    `demand` lists every salted token with the min and max length of the names that probe for it.
    """

    asked: DataFrame
    offered: DataFrame
    demand: DataFrame


class _AnchorIndex(NamedTuple):
    """Substring index over the `names` of one join side.

    `starts` holds their anchors and lengths, and `places` the positions where another name could
    start. `sieve` is a Bloom filter of the anchors in `starts`.
    """

    names: DataFrame
    starts: DataFrame
    sieve: DataFrame
    places: DataFrame


class _Index(NamedTuple):
    """Right-side indexes and statistics used by the four candidate searches."""

    by_typos: PieceIndex
    by_letters: PieceIndex
    word_counts: DataFrame
    words: _TokenIndex
    anchors: _AnchorIndex
    name_bytes: int
    demand_bytes: int

    @classmethod
    def of(cls, right: DataFrame, corpus: DataFrame, block_size: int) -> "_Index":
        """Index `right`, using token frequencies in `corpus` to pick probe and salted tokens."""
        # Reordering tokens preserves characters, so token matches have similar sorted characters.
        variants = map(_sorted_letters, [_words("key"), array_distinct(_words("key"))])
        sorted_chars = explode(array_distinct(array(*variants)))
        jobs = [
            partial(PieceIndex.of, right, col("key"), _FULL_TEXT_TOLERANCE, block_size),
            partial(PieceIndex.of, right, sorted_chars, _TOKEN_TOLERANCE, block_size),
            partial(_count_token_frequencies, corpus, block_size),
            partial(size_of, right),
        ]
        *piece_indexes, token_counts, name_bytes = run_concurrently(
            right.sparkSession, jobs
        )
        right_names = right.selectExpr("key AS partner", *tie_breaker_columns(right))
        token_index = _build_token_index(right_names, "partner", token_counts)
        probe_bounds_bytes = size_of(_empty_probe_bounds(token_counts))
        return cls(
            *piece_indexes,
            token_counts,
            token_index,
            _build_anchor_index(right_names, "partner"),
            name_bytes,
            probe_bounds_bytes,
        )

    def stored(self) -> "_Index":
        jobs = {
            "by_typos": self.by_typos.stored,
            "by_letters": self.by_letters.stored,
            "words": lambda: _TokenIndex(*map(materialize, self.words)),
            "anchors": lambda: _AnchorIndex(*map(materialize, self.anchors)),
        }
        materialized = run_concurrently(self.word_counts.sparkSession, jobs.values())
        return self._replace(**dict(zip(jobs, materialized)))

    def pairs(
        self, left: DataFrame, bring: Transform = _identity, keep: Transform = _identity
    ) -> DataFrame:
        """Return the matches for `left` that score at least `CUTOFF`.

        `bring` is applied to the left-side join inputs (tokens and positions), and `keep` to each
        search result. Candidates far outnumber matches, so they are scored before any shuffle.
        """

        def score_and_filter(candidates: DataFrame) -> DataFrame:
            scored = _score_pairs(candidates.filter(_SIMILAR_LENGTHS_SQL))
            return keep(deduplicate_matches(scored.filter(f"score >= {CUTOFF}")))

        searches = [
            lambda: score_and_filter(self.by_typos.pairs(left)),
            lambda: score_and_filter(self.by_letters.pairs(left)),
            lambda: score_and_filter(self._covered(left, bring)),
            lambda: keep(deduplicate_matches(self._contained(left, bring))),
        ]
        return deduplicate_matches(
            union_all(run_concurrently(left.sparkSession, searches))
        ).drop("precedence")

    def _covered(self, left: DataFrame, bring: Transform) -> DataFrame:
        """Find pairs whose shared tokens cover at least 90% of one name's distinct-token length."""
        left_index = _build_token_index(left, "key", self.word_counts)
        right_index = self.words
        with_join_hint = partial(broadcast_if_small, size_in_bytes=self.demand_bytes)
        left_postings = _prune_and_salt_postings(
            left_index.offered, "key", with_join_hint(right_index.demand)
        )
        right_postings = _prune_and_salt_postings(
            right_index.offered, "partner", with_join_hint(left_index.demand)
        )
        pairs = union_all(
            bring(left_tokens).join(right_tokens.hint("merge"), ["word", "lane"])
            for left_tokens, right_tokens in [
                (left_index.asked, right_postings),
                (left_postings, right_index.asked),
            ]
        )
        shared_length = length(
            array_join(array_intersect(_words("key"), _words("partner")), " ")
        )
        candidates = pairs.filter(_SIMILAR_LENGTHS_SQL).filter(
            10 * shared_length >= 9 * col("full_width")
        )
        return candidates.select("key", "partner", *tie_breaker_columns(candidates))

    def _contained(self, left: DataFrame, bring: Transform) -> DataFrame:
        """Score pairs where one name is a substring of another that is 1.5 to 8 times as long.

        Each position in the longer name is joined on its anchor to get candidate lengths, then the
        substrings of those lengths are joined to the names. Both joins are against distinct values,
        so a common prefix does not cause a row explosion.
        """
        left_index = _build_anchor_index(left.select("key"), "key")
        right_index = self.anchors
        left_bytes = size_of(left_index.names)
        left_positions = bring(
            _apply_bloom_filter(left_index.places, right_index.sieve)
        )
        right_positions = _apply_bloom_filter(right_index.places, left_index.sieve)
        left_substrings = _extract_candidate_substrings(
            left_positions, right_index, self.name_bytes, "key", "partner"
        )
        right_substrings = _extract_candidate_substrings(
            right_positions, left_index, left_bytes, "partner", "key"
        )
        pairs = (
            bring(left_substrings)
            .join(broadcast_if_small(right_index.names, self.name_bytes), "partner")
            .unionByName(
                right_substrings.join(
                    broadcast_if_small(left_index.names, left_bytes), "key", "semi"
                )
            )
        )
        return pairs.select(
            "key", "partner", *tie_breaker_columns(pairs), lit(90.0).alias("score")
        )


def _words(key: str) -> Column:
    return sort_array(split(key, " +"))


def _sorted_letters(words: Column) -> Column:
    return array_join(sort_array(split(array_join(words, " "), "")), "")


def _extract_distinct_tokens(names: DataFrame, name: str) -> DataFrame:
    return (
        names.withColumn("words", array_distinct(_words(name)))
        .selectExpr("*", "length(concat_ws(' ', words)) AS full_width")
        .selectExpr(
            name, *tie_breaker_columns(names), "full_width", "explode(words) AS text"
        )
        .selectExpr(
            "* EXCEPT (text)", "xxhash64(text) AS word", "length(text) + 1 AS width"
        )
    )


def _count_token_frequencies(names: DataFrame, block_size: int) -> DataFrame:
    """Return the frequency (`names`) and salt count (`lanes`) of tokens in more than two names.

    Probe rows are replicated to every salt, so the salt count is capped at the shuffle parallelism.
    """
    token_counts = (
        _extract_distinct_tokens(names, "key")
        .groupBy("word")
        .agg(count("*").alias("names"))
    )
    salt_count = least(
        ceil(col("names") / block_size),
        lit(get_shuffle_parallelism(names.sparkSession)),
    )
    return materialize(token_counts.filter("names > 2").withColumn("lanes", salt_count))


def _build_token_index(
    names: DataFrame, name: str, token_counts: DataFrame
) -> _TokenIndex:
    """Index all tokens of each `name` and select the rarest as probes. Frequent tokens are salted.

    Prefix filtering: up to 10% of a name can be unmatched, so probe tokens are added until they
    cover more than 10% of its length. One token is usually enough.
    """
    rarer_width_sql = f"""sum(width) OVER (
        PARTITION BY {name} ORDER BY names NULLS FIRST, width DESC, word ROWS UNBOUNDED PRECEDING
    ) - width AS rarer_width"""
    # Repartition before exploding, or the window would shuffle a copy of the name per token.
    tokens = _extract_distinct_tokens(names.repartition(name), name)
    tokens_with_counts = tokens.join(measured(token_counts), "word", "left")
    probe_tokens = tokens_with_counts.selectExpr("*", rarer_width_sql).filter(
        "10 * rarer_width <= full_width"
    )
    probe_lengths = probe_tokens.filter("lanes > 1").selectExpr(
        "word", "lanes", f"length({name}) AS shortest", f"length({name}) AS longest"
    )
    length_bounds = F.min("shortest").alias("shortest"), F.max("longest").alias(
        "longest"
    )
    id_cols = [name, *tie_breaker_columns(names)]
    return _TokenIndex(
        asked=probe_tokens.select(
            *id_cols, "word", "full_width", explode_salts("lanes").alias("lane")
        ),
        offered=_extract_distinct_tokens(names, name).select(*id_cols, "word"),
        demand=probe_lengths.unionByName(_empty_probe_bounds(token_counts))
        .groupBy("word", "lanes")
        .agg(*length_bounds),
    )


def _empty_probe_bounds(token_counts: DataFrame) -> DataFrame:
    """Return every salted token with null probe length bounds."""
    salted_tokens = token_counts.filter("lanes > 1")
    return salted_tokens.selectExpr(
        "word", "lanes", "int(NULL) AS shortest", "int(NULL) AS longest"
    )


def _prune_and_salt_postings(
    offered: DataFrame, name: str, demand: DataFrame
) -> DataFrame:
    """Assign each posting a salt (`lane`), dropping salted tokens no similar-length name probes.

    Most postings are for tokens like 'as' and 'holding', which only the shortest names probe for.
    """
    length_filter = (
        f"2 * length({name}) < 3 * longest AND 2 * shortest < 3 * length({name})"
    )
    return (
        offered.join(demand, "word", "left")
        .filter(f"lanes IS NULL OR ({length_filter})")
        .select(*offered.columns, assign_salt("lanes", name).alias("lane"))
    )


def _build_anchor_index(names: DataFrame, name: str) -> _AnchorIndex:
    sizes_sql = f"array{_ANCHOR_LENGTHS}"

    def anchor_size_sql(length_sql: str) -> str:
        return f"array_max(filter({sizes_sql}, size -> size <= {length_sql}))"

    prefixes = names.selectExpr(
        f"xxhash64(left({name}, {anchor_size_sql(f'length({name})')})) AS anchor",
        f"length({name}) AS span",
    )
    positions = (
        names.selectExpr(
            "*",
            f"length({name}) AS room",
            f"int(ceil(length({name}) / 8)) AS shortest",
            f"int(length({name}) * 2 div 3) AS longest",
        )
        .selectExpr("*", f"{anchor_size_sql('shortest')} AS smallest")
        .selectExpr("*", f"explode({sizes_sql}) AS size")
        .filter("size BETWEEN smallest AND longest")
        .selectExpr("*", "explode(sequence(1, room - size + 1)) AS place")
        .withColumn("anchor", expr(f"xxhash64(substring({name}, place, size))"))
    )
    return _AnchorIndex(
        names,
        prefixes.distinct(),
        _build_bloom_filter(prefixes),
        positions.drop("smallest", "size"),
    )


def _build_bloom_filter(anchors: DataFrame) -> DataFrame:
    return anchors.groupBy(expr(_BLOOM_CELL_SQL)).agg(
        expr(f"bit_or({_BLOOM_MASK_SQL}) AS marks")
    )


def _apply_bloom_filter(df: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Keep rows whose anchor is in `bloom_filter`, plus rare false positives, without a shuffle."""
    return (
        df.selectExpr("*", _BLOOM_CELL_SQL)
        .join(broadcast_if_small(bloom_filter, _BLOOM_BYTES), "cell")
        .filter(f"(({_BLOOM_MASK_SQL}) & ~marks) = 0")
        .drop("cell", "marks")
    )


def _extract_candidate_substrings(
    positions: DataFrame,
    other_index: _AnchorIndex,
    other_bytes: int,
    source_col: str,
    part: str,
) -> DataFrame:
    """Extract into `part` the substrings of `source_col` with an indexed name's anchor and length.

    With more names, more lengths share an anchor and fewer substrings are real names. Substrings
    that need a shuffle are therefore first Bloom-filtered on their full text.
    """
    substrings = (
        positions.join(broadcast_if_small(other_index.starts, other_bytes), "anchor")
        .filter("span BETWEEN shortest AND longest AND place + span - 1 <= room")
        .withColumn(part, expr(f"substring({source_col}, place, span)"))
        .drop("anchor", "span", "shortest", "longest", "place", "room")
    )
    if is_broadcastable(other_bytes):
        return substrings
    full_text_hash = xxhash64(part).alias("anchor")
    return _apply_bloom_filter(
        substrings.select("*", full_text_hash),
        _build_bloom_filter(other_index.names.select(full_text_hash)),
    ).drop("anchor")


def _score_pairs(pairs: DataFrame) -> DataFrame:
    """Score pairs of similar length. Only the subsequence lengths are computed in Python."""
    left_tokens = _words("key")
    right_tokens = _words("partner")
    shared_tokens = array_intersect(left_tokens, right_tokens)
    score_inputs = pairs.select(
        *pairs.columns,
        array_join(left_tokens, " ").alias("own_sorted"),
        array_join(right_tokens, " ").alias("other_sorted"),
        length(array_join(shared_tokens, " ")).alias("shared"),
        concat_ws(" ", shared_tokens, array_except(left_tokens, right_tokens)).alias(
            "own_set"
        ),
        concat_ws(" ", shared_tokens, array_except(right_tokens, left_tokens)).alias(
            "other_set"
        ),
    )

    # Marked nondeterministic so the cutoff filter isn't pushed into the joins, repeating the call.
    lcs_udf = arrow_udf(common_subsequence_lengths, "int").asNondeterministic()

    # Each score is a single division of whole numbers, so that equal fractions compare equal.
    def weighted_ratio(weight: float, a: str, b: str) -> Column:
        return weight * lcs_udf(a, b) / (length(a) + length(b))

    score = greatest(
        weighted_ratio(200.0, "key", "partner"),
        weighted_ratio(190.0, "own_sorted", "other_sorted"),
        weighted_ratio(190.0, "own_set", "other_set"),
        expr("190D * shared / (shared + least(length(own_set), length(other_set)))"),
    )
    return score_inputs.select(*pairs.columns, score.alias("score"))


def common_subsequence_lengths(a: pa.Array, b: pa.Array) -> pa.Array:
    """Return the longest common subsequence (LCS) length of each pair of strings.

    Unequal pairs are bucketed by length. The dynamic programming tables in a bucket are filled
    together, one vectorized row at a time.
    """
    lengths = (
        pc.max_element_wise(pc.utf8_length(a), pc.utf8_length(b)).to_numpy().copy()
    )
    length_buckets = np.where(pc.not_equal(a, b), np.frexp(lengths)[1], 0)
    for bucket in np.setdiff1d(length_buckets, 0):
        indices = (length_buckets == bucket).nonzero()[0]
        a_matrix, b_matrix = (
            _to_code_point_matrix(strings.take(indices)) for strings in (a, b)
        )
        dp_row = np.zeros((len(b_matrix) + 1, len(indices)), np.int32)
        for code_points in a_matrix:
            match_lengths = dp_row[:-1] + (
                (b_matrix == code_points) & (code_points > 0)
            )
            np.maximum.accumulate(np.maximum(dp_row[1:], match_lengths), out=dp_row[1:])
        lengths[indices] = dp_row[-1]
    return pa.array(lengths, pa.int32())


def _to_code_point_matrix(strings: pa.Array) -> np.ndarray:
    """Return one zero-padded column of code points per string. Match keys never contain NUL."""
    return (
        np.array(strings.to_pylist(), str)
        .view(np.uint32)
        .reshape(len(strings), -1)
        .T.copy()
    )
