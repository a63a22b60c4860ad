"""Find all pairs of names within a few edits of each other, without comparing all pairs.

Cut a name into k + 1 pieces: k edits must leave one piece intact, at a predictable place in the
other name (Pass-Join, Li et al., VLDB 2011). So an equi-join on pieces finds every pair. The names
that have a piece are the members of its block, and those that look for it are its probes.

Pieces like 'lding as' make blocks that hold a fixed share of all names. Such a crowded block is
cut again, this time where its members differ, until blocks are small. The argument holds for any
way of cutting, so nothing is lost. A block whose members are too alike to be told apart is salted.

A name has hundreds of pieces to look for, and more with every level, so pieces are not shuffled.
Whole names are sent to *tiles*, each of which holds the members of some lengths. Both sides are cut
there, and joined where they lie. A tile that is too large for a task is joined in several *sweeps*,
which read the same shuffle and take a share of the blocks each.

All functions take frames of distinct, non-empty `key` values. They read them several times, so
the frames should be materialized.
"""

import math
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    desc,
    explode,
    expr,
    rank,
    struct,
    xxhash64,
)

from dealcast.functions.columns import union_all
from dealcast.operators.keyed import (
    broadcast_if_small,
    explode_salts,
    first_per_key,
    is_broadcastable,
    assign_salt,
    size_of,
)
from dealcast.runtime import materialize

CUTOFF = 90

# Up to this many members, going through a block is cheaper than cutting it again.
BLOCK_SIZE = 2000

# Another level takes about as long as this many full blocks, so less crowding is put up with.
LEVEL_COST = 250

# Long names allow many edits, so their inventories rule less out and each pair costs far more.
_PAIR_COST_SQL = "if(size > 32, 20, 1)"

# The members of a sweep take this much of a task's memory on average, and at most twice as much.
TILE_BYTES = 256 << 20

# Every sweep reads its whole tile and is a branch of the plan. Beyond this many, tiles are added.
_MAX_SWEEPS = 8

# Cuts are planned on a share of the names that leaves about this many members of a full block.
_TARGET_SAMPLE_SIZE = 125

_ROW_OVERHEAD_BYTES = 64
_ROW_BYTES_SQL = (
    f"(bigint(octet_length(key)) + octet_length(text) + {_ROW_OVERHEAD_BYTES})"
)

# How often each character occurs, folded to 32 classes and counted in a Gray code of two bits.
# Adding or removing a character flips one bit, however long the name is.
_CHAR_SIGNATURE_SQL = f"""aggregate(split(text, ''), 0L, (seen, c) -> seen ^ shiftleft(1L,
    ascii(c) % 32 + bit_count(seen & shiftleft({2**32 + 1}L, ascii(c) % 32)) % 2 * 32))"""

# Equally long starts of two near texts are at most this many edits apart.
_PREFIX_EDITS_SQL = "(edits + abs(gap))"
_PREFIXES_SQL = ", ".join(
    f"left({text}, 2 * {_PREFIX_EDITS_SQL})" for text in ("text", "partner_text")
)

# CASE keeps the cheap tests first, and keeps the optimizer from deriving null checks that would
# compute every inventory twice.
_WITHIN_DISTANCE_SQL = f"""CASE WHEN bit_count(inventory ^ partner_inventory) > 2 * losses - gap THEN false
                    WHEN text = partner_text THEN true
                    WHEN edits > 8 AND levenshtein({_PREFIXES_SQL}, {_PREFIX_EDITS_SQL}) < 0 THEN false
                    ELSE levenshtein(text, partner_text, edits) >= 0 END"""

_CANDIDATE_COLUMNS = (
    "key AS partner",
    "text AS partner_text",
    "inventory AS partner_inventory",
)

# Where a piece starts and stops.
_EVEN_SEGMENT_BOUNDS = (
    "int(piece * size div pieces) AS start",
    "int((piece + 1) * size div pieces) AS stop",
)
_PLANNED_SEGMENT_BOUNDS = ("cuts[piece] AS start", "cuts[piece + 1] AS stop")


@dataclass(frozen=True)
class Tolerance:
    """How many edits may separate two texts, as SQL over their lengths, in integer arithmetic.

    With `substitutions` that is `share` of the longer length (Levenshtein distance). Without, only
    insertions and deletions count, and it is `share` of the summed lengths.
    """

    share: Fraction
    substitutions: bool = True

    @classmethod
    def for_similarity(cls, cutoff: int) -> "Tolerance":
        if not 0 < cutoff <= 100:
            raise ValueError(f"The cutoff must lie between 1 and 100, not {cutoff}")
        return cls(Fraction(100 - cutoff, 100))

    @property
    def _stretch(self) -> Fraction:
        return (1 if self.substitutions else 1 + self.share) / (1 - self.share)

    def longest_partner(self, length: str) -> str:
        return _floor_multiply_sql(length, self._stretch)

    def shortest_partner(self, length: str) -> str:
        return f"({length} - {_floor_multiply_sql(length, 1 - 1 / self._stretch)})"

    def edits(self, length: str, other: str) -> str:
        basis = (
            f"greatest({length}, {other})"
            if self.substitutions
            else f"{length} + {other}"
        )
        return _floor_multiply_sql(basis, self.share)

    def pieces(self, length: str) -> str:
        return f"({self.edits(length, self.longest_partner(length))} + 1)"


def _floor_multiply_sql(value: str, factor: Fraction) -> str:
    return f"int(({value}) * {factor.numerator}L div {factor.denominator})"


def tie_breaker_columns(names: DataFrame) -> list[str]:
    """List the `precedence` column, if `names` have one. It goes with them into their pairs."""
    return [column for column in names.columns if column == "precedence"]


def deduplicate_matches(matches: DataFrame) -> DataFrame:
    """Keep each match once or, if the partners have a `precedence`, only each key's best.

    Every task reduces its own matches first, so it then shuffles at most one row per key.
    """
    if not tie_breaker_columns(matches):
        return matches.distinct()
    return first_per_key(matches, ["key"], struct(-col("score"), "precedence"))


def levenshtein_pairs(
    left: DataFrame,
    right: DataFrame,
    cutoff: int = CUTOFF,
    block_size: int = BLOCK_SIZE,
    nearest: int | None = None,
) -> DataFrame:
    """Return (key, partner, score) wherever 100 * (1 - distance / longer length) >= `cutoff`.

    A caller that wants only each key's `nearest` partners gets all of those and their ties. Most
    of the others are then dropped before they are shuffled. If `right` has a `precedence`, only
    each key's best partner is returned, and of equally good ones the first.
    """
    index = PieceIndex.of(
        right, col("key"), Tolerance.for_similarity(cutoff), block_size
    )
    longer = "greatest(length(key), length(partner))"
    # A single division of whole numbers, so that equal fractions give equal scores.
    score = f"100D * ({longer} - levenshtein(key, partner)) / {longer} AS score"
    place = rank().over(Window.partitionBy("tile", "key").orderBy(desc("score")))

    def scored(probes: DataFrame, members: DataFrame) -> DataFrame:
        pairs = _find_similar_pairs(probes, members).selectExpr("*", score)
        if nearest is not None:
            pairs = pairs.withColumn("place", place).filter(f"place <= {nearest}")
        return pairs.select("key", "partner", *tie_breaker_columns(pairs), "score")

    matches = union_all(scored(*sides) for sides in index.in_tiles(left))
    return deduplicate_matches(matches).drop("precedence")


def find_spanning_pairs(
    names: DataFrame, cutoff: int = CUTOFF, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return enough of the `levenshtein_pairs` within `names` to connect the same names.

    A large group of near copies has too many pairs to list. But two names that are both near the
    hub of their block are connected through it, so they are kept from meeting each other. Of two
    names of different length, only the longer looks for the other.
    """
    tolerance = Tolerance.for_similarity(cutoff)
    index = PieceIndex.of(names, col("key"), tolerance, block_size)
    edits = tolerance.edits("own_size", "size")
    is_spoke = (
        f"(key <> hub AND levenshtein(key, coalesce(hub, ''), {edits}) >= 0) IS TRUE"
    )

    def divided(rows: DataFrame, half: str) -> DataFrame:
        halves = rows.withColumn("half", expr(half))
        return halves.withColumn("block", xxhash64("block", "half"))

    visited = f"explode_outer(if({is_spoke}, array(false), array(false, true)))"
    links = union_all(
        _find_similar_pairs(divided(probes, visited), divided(members, is_spoke))
        for probes, members in index.in_tiles(names, "gap >= 0")
    )
    return links.select("key", "partner").distinct()


class _BlockingLevel(NamedTuple):
    """One cutting of members, and the bytes that it makes of those of each length.

    The last level has no `plan` for crowded blocks.
    """

    cuts: tuple[str, str]
    bytes_by_length: Counter
    plan: DataFrame | None


@dataclass(frozen=True)
class PieceIndex:
    """Names as the `members` of blocks, and the cuts that lead any other name to those blocks."""

    text: Column
    tolerance: Tolerance
    levels: list[_BlockingLevel]
    uncut: DataFrame
    is_stored: bool = False

    @classmethod
    def of(
        cls, names: DataFrame, text: Column, tolerance: Tolerance, block_size: int
    ) -> "PieceIndex":
        """Index `names` by the `text` made from each key. Runs jobs for each level."""
        uncut = _build_index_entries(names, text, tolerance)
        return cls(
            text,
            tolerance,
            list(_iter_blocking_levels(uncut.drop("precedence"), block_size)),
            uncut,
        )

    def stored(self) -> "PieceIndex":
        """Store the members, so that short lists of names can be broadcast past them.

        They are stored whole and cut as they are read, since their pieces multiply at every level.
        """
        return replace(self, uncut=materialize(self.uncut), is_stored=True)

    @property
    def members(self) -> DataFrame:
        return union_all(self._members_by_level(self.uncut))

    def probes(self, names: DataFrame) -> DataFrame:
        """Give each of `names` a row for every `block` in which it may find a partner."""
        return union_all(
            self._probes_by_level(_build_probes(self._visits(names), self.tolerance))
        )

    def pairs(self, names: DataFrame) -> DataFrame:
        """Return (key, partner), at least once, for the `names` and members whose texts are near.

        Without substitutions this is a superset, which the caller's score has to narrow. A pair
        keeps the `tie_breaker` of its partner.
        """
        if self.is_stored and self._is_short(names):
            order = tie_breaker_columns(self.uncut)
            partners = self.members.selectExpr("block", *_CANDIDATE_COLUMNS, *order)
            met = broadcast(self.probes(names)).join(partners, "block")
            return (
                met.filter(_WITHIN_DISTANCE_SQL)
                .select("key", "partner", *order)
                .distinct()
            )
        return union_all(
            _find_similar_pairs(*sides) for sides in self.in_tiles(names)
        ).drop("tile")

    def in_tiles(
        self, names: DataFrame, wanted: str = "true"
    ) -> Iterator[tuple[DataFrame, DataFrame]]:
        """Give per level and sweep the `wanted` probes of `names` and the members, by `tile`.

        A length that is more than one core's share has several tiles, and its probes go to all of
        them. More members of a length add sweeps, so that the probes are not copied more often.
        """
        loads = Counter()
        for level in self.levels:
            loads |= level.bytes_by_length
        cores = max(2, names.sparkSession.sparkContext.defaultParallelism)
        count = max(cores, math.ceil(loads.total() / TILE_BYTES))
        spans, first, most_sweeps = ["0, array(0, 1, 1)"], 0, 1
        for length, load in loads.most_common():
            share = Fraction(load, loads.total())
            lanes = math.ceil(max(cores * share, count * share / _MAX_SWEEPS))
            sweeps = math.ceil(count * share / lanes)
            spans.append(f"{length}, array({first}, {lanes}, {sweeps})")
            first, most_sweeps = first + lanes, max(most_sweeps, sweeps)
        span = f"map({', '.join(spans)})[size]"

        def dealt(rows: DataFrame, lane: Column) -> DataFrame:
            return (
                rows.withColumn("span", expr(span))
                .withColumn("lane", lane)
                .selectExpr(
                    "* EXCEPT (span, lane)", f"(span[0] + lane) % {count} AS tile"
                )
                .repartitionById(count, "tile")
            )

        def swept(rows: DataFrame, by_level: Callable) -> Iterator[DataFrame]:
            if most_sweeps == 1:
                yield from by_level(rows)
                return
            rows = rows.selectExpr("*", f"{span}[2] AS sweeps")
            for sweep in range(most_sweeps):
                # A filter would be pushed below the shuffle, and give each sweep its own.
                turn = f"explode(if(sweeps > {sweep}, array({sweep}), NULL)) AS sweep"
                for pieces in by_level(rows.selectExpr("*", turn)):
                    yield pieces.filter("pmod(block, sweeps) = sweep").drop(
                        "sweep", "sweeps"
                    )

        probes = _build_probes(
            dealt(self._visits(names), explode_salts("span[1]")), self.tolerance
        )
        members = dealt(self.uncut, assign_salt("span[1]", "key"))
        return zip(
            swept(probes.filter(wanted), self._probes_by_level),
            swept(members, self._members_by_level),
        )

    def _is_short(self, names: DataFrame) -> bool:
        """Tell whether the probes of `names` may be broadcast, without cutting a long list."""
        return is_broadcastable(size_of(self._visits(names))) and is_broadcastable(
            size_of(self.probes(names))
        )

    def _visits(self, names: DataFrame) -> DataFrame:
        """Give each of `names` a row for every `size` that a partner can have."""
        ends = self.tolerance.shortest_partner, self.tolerance.longest_partner
        sizes = ", ".join(end("own_size") for end in ends)
        # Long names have very many probes, and mostly for lengths that no member has.
        lengths = ", ".join(map(str, [0, *self.levels[0].bytes_by_length]))
        return (
            _prepare_texts(names, self.text)
            .selectExpr("* EXCEPT (own_size)", f"explode(sequence({sizes})) AS size")
            .filter(f"size IN ({lengths})")
        )

    def _probes_by_level(self, probes: DataFrame) -> Iterator[DataFrame]:
        return self._by_level(probes, _segment_probes, explode_salts("lanes"))

    def _members_by_level(self, members: DataFrame) -> Iterator[DataFrame]:
        return self._by_level(
            members, _segment_index_entries, assign_salt("lanes", "key")
        )

    def _by_level(
        self, rows: DataFrame, cut: Callable, lane: Column
    ) -> Iterator[DataFrame]:
        """Give for each level the pieces of `rows` that are cut no further."""
        for level in self.levels:
            rows = cut(rows, level.cuts).drop("cuts")
            yield _salt_leaf_blocks(rows, level.plan, lane)
            if level.plan is not None:
                rows = _select_rows_to_split(rows, level.plan)


def _find_similar_pairs(probes: DataFrame, members: DataFrame) -> DataFrame:
    """Return the distinct (tile, key, partner) of near texts. No step needs another shuffle."""
    order = tie_breaker_columns(members)
    # Going through a list is much faster than through a hash table's rows of the same key.
    partners = expr(
        f"collect_list(struct({', '.join([*_CANDIDATE_COLUMNS, *order])})) AS partners"
    )
    blocks = members.groupBy("tile", "block").agg(partners).hint("shuffle_hash")
    return (
        probes.join(blocks, ["tile", "block"])
        .withColumn("met", explode("partners"))
        .select(*probes.columns, "met.*")
        .filter(_WITHIN_DISTANCE_SQL)
        .select("tile", "key", "partner", *order)
        .distinct()
    )


def _prepare_texts(names: DataFrame, text: Column, *kept: str) -> DataFrame:
    return names.select("key", text.alias("text"), *kept).selectExpr(
        "*", "length(text) AS own_size", f"{_CHAR_SIGNATURE_SQL} AS inventory"
    )


def _build_index_entries(
    names: DataFrame, text: Column, tolerance: Tolerance
) -> DataFrame:
    """Start every name in the block of its length."""
    return _prepare_texts(names, text, *tie_breaker_columns(names)).selectExpr(
        "*",
        "own_size AS size",
        "own_size AS block",
        f"{tolerance.pieces('own_size')} AS pieces",
    )


def _build_probes(visits: DataFrame, tolerance: Tolerance) -> DataFrame:
    """Start every name in the block of the `size` that it visits.

    `losses` is how many of the name's characters the partner can lack.
    """
    edits = tolerance.edits("own_size", "size")
    if tolerance.substitutions:
        stride, losses = 1, "edits + least(gap, 0)"
    else:
        # Every insertion or deletion moves the text by one, which fixes the parity of all counts.
        edits = f"{edits} - ({edits} + own_size + size) % 2"
        stride, losses = 2, "int((edits + gap) div 2)"
    return (
        visits.selectExpr("*", "length(text) AS own_size")
        .selectExpr(
            "*",
            "size AS block",
            f"{tolerance.pieces('size')} AS pieces",
            "own_size - size AS gap",
            f"{edits} AS edits",
        )
        .selectExpr("*", f"{stride} AS stride", f"{losses} AS losses")
    )


def _assign_child_blocks(pieces: DataFrame) -> DataFrame:
    child = "xxhash64(block, piece, substring(text, start + shift + 1, stop - start)) AS block"
    return pieces.selectExpr("* EXCEPT (block, piece, start, stop, shift)", child)


def _segment_index_entries(members: DataFrame, cuts: tuple[str, str]) -> DataFrame:
    pieces = members.selectExpr("*", "explode(sequence(0, pieces - 1)) AS piece")
    return _assign_child_blocks(pieces.selectExpr("*", *cuts, "0 AS shift"))


def _segment_probes(probes: DataFrame, cuts: tuple[str, str]) -> DataFrame:
    """Look for each piece wherever it can lie.

    Some intact piece has exactly as many edits before it as its number, and the rest after it.
    That limits how far it can have moved from either end.
    """
    shifts = "greatest(-piece, gap - (edits - piece)), least(piece, gap + (edits - piece)), stride"
    return _assign_child_blocks(
        probes.selectExpr("*", "explode(sequence(0, edits)) AS piece")
        .selectExpr("*", *cuts)
        .selectExpr("*", f"explode(sequence({shifts})) AS shift")
        .filter("(shift BETWEEN -start AND own_size - stop) IS TRUE")
    )


def _iter_blocking_levels(
    members: DataFrame, block_size: int
) -> Iterator[_BlockingLevel]:
    """Cut again and again, until the crowding that is left would not pay for another level.

    Crowding is judged on one name in `step`. That decides only how fast the pairs are found: all
    names are then cut by the plan, and any plan finds every pair.
    """
    step = max(1, block_size // _TARGET_SAMPLE_SIZE)
    cuts = _EVEN_SEGMENT_BOUNDS
    loads = _estimate_bytes_by_length(members, 1)
    members = members.filter(f"pmod(xxhash64(size, key), {step}) = 0")
    while True:
        members = _segment_index_entries(members, cuts).drop("cuts")
        lanes = expr(
            f"ceil({step} * count(*) * {_PAIR_COST_SQL} / {block_size}) AS lanes"
        )
        crowded = members.groupBy("block", "size").agg(lanes).filter("lanes > 1")
        plan_bytes, crowding = crowded.selectExpr(
            f"sum(6 * size + {_ROW_OVERHEAD_BYTES})",
            "coalesce(sum(pow(lanes, 2)), 0)",
        ).first()
        if crowding <= LEVEL_COST:
            yield _BlockingLevel(cuts, loads, None)
            return

        crowded = broadcast_if_small(crowded.select("block", "lanes"), plan_bytes)
        crowd = materialize(members.join(crowded, "block"))
        plan = broadcast_if_small(
            materialize(_plan_skewed_blocks(crowd, plan_bytes, step)), plan_bytes
        )
        yield _BlockingLevel(cuts, loads, plan)
        members = _select_rows_to_split(crowd.drop("lanes"), plan)
        cuts = _PLANNED_SEGMENT_BOUNDS
        if not (loads := _estimate_bytes_by_length(members, step)):
            return


def _estimate_bytes_by_length(members: DataFrame, step: int) -> Counter:
    """Measure the pieces that `members` are about to be cut into, if each stands for `step`."""
    sums = members.groupBy("size").agg(expr(f"{step} * sum(pieces * {_ROW_BYTES_SQL})"))
    return Counter(dict(sorted(sums.collect())))


def _select_rows_to_split(rows: DataFrame, plan: DataFrame) -> DataFrame:
    return rows.join(plan.filter("cuts IS NOT NULL").select("block", "cuts"), "block")


def _salt_leaf_blocks(
    rows: DataFrame, plan: DataFrame | None, lane: Column
) -> DataFrame:
    """Keep the rows whose block is not cut again, and salt those of a crowded one."""
    if plan is None:
        return rows.selectExpr("*", "string(NULL) AS hub")
    in_lanes = (
        rows.join(plan, "block", "left").filter("cuts IS NULL").withColumn("lane", lane)
    )
    return in_lanes.withColumn("block", xxhash64("block", "lane")).drop(
        "cuts", "lanes", "lane"
    )


def _plan_skewed_blocks(crowd: DataFrame, plan_bytes: int, step: int) -> DataFrame:
    """Give each crowded block `lanes`, a member as `hub`, and `cuts` if they halve its pairs."""
    proposed = crowd.join(
        broadcast_if_small(_choose_splits_by_entropy(crowd), plan_bytes), "block"
    )
    parent = ["parent", "cuts", "pieces", "lanes"]

    def pairs(seen: str) -> str:
        """A pair of two names is `step` times less likely to be seen than a single name."""
        return f"{seen} * ({step}D * ({seen} - 1) + 1)"

    return (
        _segment_index_entries(
            proposed.withColumn("parent", col("block")), _PLANNED_SEGMENT_BOUNDS
        )
        .groupBy(*parent, "block")
        .agg(F.count("*").alias("n"), F.min("key").alias("hub"))
        .groupBy(*parent)
        .agg(
            expr(f"2 * sum({pairs('n')}) <= {pairs('sum(n) / pieces')} AS pays"),
            expr("max_by(hub, (n, hub)) AS hub"),
        )
        .selectExpr("parent AS block", "if(pays, cuts, NULL) AS cuts", "lanes", "hub")
    )


def _choose_splits_by_entropy(crowd: DataFrame) -> DataFrame:
    """Propose per block the `cuts` that give every piece the same share of its variety.

    A position's variety is minus the log of the chance that two members agree on it.
    """
    return (
        crowd.selectExpr(
            "block", "pieces", "posexplode(split(text, '')) AS (position, letter)"
        )
        .groupBy("block", "pieces", "position", "letter")
        .agg(F.count("*").alias("n"))
        .groupBy("block", "pieces", "position")
        .agg(expr("ln(pow(sum(n), 2) / sum(pow(n, 2))) AS variety"))
        .selectExpr(
            "*",
            """least(pieces - 1, floor(pieces * try_divide(
                   sum(variety) OVER (PARTITION BY block ORDER BY position) - variety / 2,
                   sum(variety) OVER (PARTITION BY block)))) AS owner""",
        )
        .groupBy("block", "pieces")
        .agg(collect_list("owner").alias("owners"))
        .selectExpr(
            "block",
            "transform(sequence(0, pieces), i -> size(filter(owners, owner -> owner < i))) AS cuts",
        )
    )
