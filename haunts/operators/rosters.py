"""Who meets whom in which groups, counted member by member instead of pair by pair.

Joining two tables on their group and aggregating by pair shuffles a row for every
meeting. Here each member is sent the rosters of their groups as arrays instead. That
takes about one row per membership, and leaves each member's pairs in one task, where
they are counted, ranked or filtered before any of them becomes a row.

If users 1, 2 and 3 have been to one venue and users 1 and 2 to another, user 1 receives
the rosters [1, 2, 3] and [1, 2], and so meets user 2 twice and user 3 once.

No array grows with the data. A large group is cut into blocks that meet in a grid of
tasks, and the meetings of a member who has very many are shared out over all tasks.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    ceil,
    col,
    collect_list,
    count,
    explode,
    explode_outer,
    expr,
    greatest,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from haunts.functions.tally import PairCounts, iter_pair_counts
from haunts.operators.skew import is_small, lookup_join, count_rows_per_key
from haunts.session import TASK_ROWS, shuffle_partition_count
from haunts.sources.scratch import materialize

# An entry of an array is so much cheaper than a row that a task takes this many of them in place of one.
ENTRIES_PER_ROW = 4

# With more blocks than this, a group's members are spread over the tasks before they are copied for each block.
BLOCK_COUNT_THRESHOLD = 50

SummaryFn = Callable[[PairCounts], Sequence[np.ndarray]]


class Rosters:
    """Each of the ``readers`` meets everyone ``listed`` in their group, by default the readers themselves.

    Both tables have an integer ``member``, the columns ``on`` that name a group, and only such further columns as
    the tally needs. No number may be null. They are read several times, so pass rows that are written or cheap.

    Readers who agree in the column ``home`` are counted in the same task, and a member must have only one home.
    Copies of a roster that go to one task compress to little more than one, so neighbours should share a home.
    """

    def __init__(
        self,
        readers: DataFrame,
        listed: DataFrame | None = None,
        on: Sequence[str] = ("group",),
        home: str = "member",
    ):
        self._home = home
        self._upward = False
        self._readers = readers
        self._listed = readers if listed is None else listed
        self._on = list(on)
        task_rows = TASK_ROWS.read(readers.sparkSession)
        self._block_length = math.isqrt(task_rows)
        self._task_entries = task_rows * ENTRIES_PER_ROW
        if listed is None:
            self.sizes = readers.groupBy(*on).agg(
                count("*").alias("readers"), count("*").alias("listed")
            )
        else:
            self.sizes = count_rows_per_key(on, readers=readers, listed=listed)
        if not is_small(readers):
            self.sizes = materialize(self.sizes)
        totals = self.sizes.selectExpr(
            "sum(listed)",
            "sum(double(readers) * listed)",
            "sum(readers + listed)",
            "max(greatest(readers, listed))",
        )
        self.entries, self.meetings, self._rows, self._largest = (
            total or 0 for total in totals.first()
        )

    @classmethod
    def with_bystanders(
        cls, members: DataFrame, on: Sequence[str] = ("group",)
    ) -> "Rosters":
        """The members of a group meet each other, except for two whose column ``bystander`` is true."""
        reads = explode(expr("IF(bystander, array(false), array(false, true))"))
        return cls(members.withColumn("bystander", reads), members, [*on, "bystander"])

    @classmethod
    def upward(cls, members: DataFrame, unlisted: Sequence[str] = ()) -> "Rosters":
        """Members are sent only the larger ones of their groups, which halves the work.

        The ``unlisted`` columns are known of the reader alone, and take no room in the rosters.
        """
        rosters = cls(members)
        rosters._listed = members.drop(*unlisted)
        rosters._upward = True
        return rosters

    @property
    def splits_members(self) -> bool:
        """Whether some member's pairs are shared out over several tallies. A pair is always whole."""
        return self._busy_members is not None

    def tally(
        self, summarize: SummaryFn, schema: str, introductions: DataFrame | None = None
    ) -> DataFrame:
        """The rows that ``summarize`` makes of each tally, which it returns as one array per column of ``schema``.

        ``introductions`` are single meetings to add: a reader's columns, and a listed row's as ``other_<column>``.
        """
        columns = StructType.fromDDL(schema)
        layout = to_arrow_schema(columns)

        def summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for pairs in iter_pair_counts(batches):
                yield pa.record_batch(list(summarize(pairs)), schema=layout)

        delivered = self._delivered()
        if introductions is not None:
            delivered = delivered.unionByName(
                introductions.withColumns(
                    {name: F.array(name) for name in self._arrays}
                )
            )
        return (
            self._by_member(delivered)
            .sortWithinPartitions("member")
            .mapInArrow(summaries, columns)
        )

    @property
    def _arrays(self) -> list[str]:
        return [
            f"other_{name}" for name in self._listed.columns if name not in self._on
        ]

    @cached_property
    def _width(self) -> int:
        """Adaptive execution would size these stages by their few rows, and not by the meetings in them."""
        tasks = shuffle_partition_count(
            self._readers.sparkSession, self._rows + self.meetings / ENTRIES_PER_ROW
        )
        waves = self.meetings / self._task_entries / tasks
        # Beyond a few waves, tasks get longer as well as more, which keeps the shuffle's blocks from getting tiny.
        return tasks * max(1, round(min(waves, 4 * waves**0.25)))

    @cached_property
    def _large_groups(self) -> DataFrame | None:
        """The sizes of the groups that are cut into blocks; None if there are none."""
        if self._largest <= self._block_length:
            return None
        return materialize(
            self.sizes.where(greatest("readers", "listed") > self._block_length)
        )

    @cached_property
    def _busy_members(self) -> DataFrame | None:
        """The members who may have more meetings than suit one task; None if there are none."""
        if self.entries <= self._task_entries:
            return None
        meetings = (
            self._with_sizes(self._readers)
            .groupBy("member")
            .agg(F.sum("listed").alias("meetings"))
        )
        busy = materialize(meetings.where(col("meetings") > self._task_entries))
        return None if busy.isEmpty() else busy

    def _with_sizes(self, rows: DataFrame) -> DataFrame:
        """Add the group's ``readers`` and ``listed``. For a group of one block they are an upper bound."""
        bounds = dict.fromkeys(
            ["readers", "listed"], min(self._largest, self._block_length)
        )
        if self._large_groups is None:
            return rows.withColumns(
                {name: lit(bound) for name, bound in bounds.items()}
            )
        return lookup_join(rows, self._large_groups, self._on, "left").fillna(bounds)

    def _delivered(self) -> DataFrame:
        """A row per reader and block of their group's roster."""
        if self._large_groups is None:
            cell = self._on
            readers = self._readers
            rosters = self._collected(self._listed, cell)
        else:
            cell = [*self._on, "readers_block", "listed_block"]
            readers = self._readers_in_grid()
            rosters = self._rosters_in_grid(cell)
        joined = readers.repartition(self._width, *cell).join(
            rosters.hint("merge"), cell
        )
        if self._upward:
            joined = joined.withColumn(
                "first_larger", _upper_bound_index("other_member", col("member"))
            )
            joined = joined.withColumns(
                {
                    name: F.slice(name, "first_larger", size(name))
                    for name in self._arrays
                }
            )
        return joined.select(*self._readers.columns, *self._arrays).drop(*self._on)

    def _readers_in_grid(self) -> DataFrame:
        readers = self._in_blocks(self._readers, "readers")
        if self._largest > BLOCK_COUNT_THRESHOLD * self._block_length:
            readers = readers.repartition(self._width, *self._on, "readers_block")
        return self._for_all_blocks(readers, "listed")

    def _rosters_in_grid(self, cell: Sequence[str]) -> DataFrame:
        listed = self._in_blocks(self._listed, "listed")
        if self._largest <= BLOCK_COUNT_THRESHOLD * self._block_length:
            return self._collected(self._for_all_blocks(listed, "readers"), cell)
        blocks = self._collected(listed, [*self._on, "listed_block", "readers"])
        return self._for_all_blocks(blocks, "readers").repartition(self._width, *cell)

    def _collected(self, listed: DataFrame, keys: Sequence[str]) -> DataFrame:
        names = [array.removeprefix("other_") for array in self._arrays]
        entries = collect_list(struct(*names))
        entries = sort_array(entries) if self._upward else entries
        blocks = listed.repartition(self._width, *keys).groupBy(*keys)
        return blocks.agg(
            *[entries[name].alias(array) for name, array in zip(names, self._arrays)]
        )

    def _in_blocks(self, rows: DataFrame, side: str) -> DataFrame:
        sized = self._with_sizes(rows).where("readers > 0 AND listed > 0")
        return sized.withColumn(
            f"{side}_block",
            pmod(xxhash64("member"), ceil(col(side) / self._block_length)),
        )

    def _for_all_blocks(self, rows: DataFrame, side: str) -> DataFrame:
        last_block = ceil(col(side) / self._block_length) - 1
        return rows.withColumn(f"{side}_block", explode(sequence(lit(0), last_block)))

    def _by_member(self, delivered: DataFrame) -> DataFrame:
        """Bring each member's rosters together. A busy member's are taken apart and brought together by pair."""
        if self._busy_members is None:
            return delivered.repartition(self._width, self._home)
        marked = lookup_join(delivered, self._busy_members, ["member"], "left")
        places = when(
            col("meetings").isNotNull(), sequence(lit(1), size("other_member"))
        )
        pieces = marked.withColumn("place", explode_outer(places)).withColumns(
            {
                name: expr(f"IF(place IS NULL, {name}, slice({name}, place, 1))")
                for name in self._arrays
            }
        )
        other = expr("IF(place IS NULL, NULL, other_member[0])")
        return pieces.repartition(self._width, self._home, other).select(
            *delivered.columns
        )


def _upper_bound_index(roster: str, member: Column) -> Column:
    """Where the entries above a member begin in a sorted roster. If the member is on it, that is the next place."""
    place = array_position(roster, member).cast("int")
    return 1 + when(place > 0, place).otherwise(
        size(F.filter(roster, lambda other: other < member))
    )
