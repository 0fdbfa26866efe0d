"""The board lookup table: headline instruments with their sections, labels and display order."""

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast, col

from quoteloom.sources.tables import read_table

# The board is configuration: each row becomes a column of the snapshot and of a family table.
# A larger board indicates a misconfiguration and is rejected before anything is broadcast.
MAX_BOARD_ROWS = 1_000


class Board:
    """A board table validated to be small enough to broadcast and to build query plans from."""

    def __init__(self, df: DataFrame):
        sorted_df = df.orderBy("display_rank", "instrument")
        self.frame = df
        self.entries: list[Row] = sorted_df.limit(MAX_BOARD_ROWS + 1).collect()
        if len(self.entries) > MAX_BOARD_ROWS:
            raise ValueError(f"a board holds at most {MAX_BOARD_ROWS} instruments")

    @property
    def instruments(self) -> list[str]:
        """The instruments in display order."""
        return [entry.instrument for entry in self.entries]

    @property
    def sections(self) -> dict[str, list[str]]:
        """The instruments grouped by section, in display order."""
        sections: dict[str, list[str]] = {}
        for entry in self.entries:
            sections.setdefault(entry.section, []).append(entry.instrument)
        return sections

    @property
    def currency_section(self) -> str:
        """The section containing the currencies (instruments in the ``fx`` family)."""
        for entry in self.entries:
            if entry.family == "fx":
                return entry.section
        raise LookupError("the board lists no currency")

    def keep(self, df: DataFrame) -> DataFrame:
        """Filter to board instruments. Unlike a join, the predicate is pushed down to the scan."""
        return df.filter(col("instrument").isin(self.instruments))

    def annotate(self, df: DataFrame, *columns: str) -> DataFrame:
        """Left join the given board columns; they are null for instruments not on the board."""
        lookup_df = broadcast(self.frame.select("instrument", *columns))
        return df.join(lookup_df, "instrument", "left")


def read_board(spark: SparkSession, data_dir: str) -> Board:
    """Read the board table from a data folder."""
    return Board(read_table(spark, data_dir, "board"))
