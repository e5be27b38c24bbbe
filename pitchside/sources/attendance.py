"""Season attendance records extracted from scraped team pages.

Parsing HTML is the one step Spark has no built-in for. A vectorised pandas
UDF runs the standard library's ``html.parser`` over each page of an Arrow
batch and returns only the cell texts the record needs; picking positions,
typing numbers and deduplicating are ordinary Spark expressions.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from pitchside.functions.html import PageParser
from pitchside.functions.shipping import ship_by_value

ship_by_value(__name__)

# Marker in the href of the link that names the team a page belongs to.
TEAM_LINK_MARKER = "/spielplan/verein/"

# Cell classes of interest: right-aligned numbers, centred numbers, and the
# highlighted stadium-name cell.
RIGHT, CENTRE, MAIN = "rechts", "zentriert", "hauptlink"

ATTENDANCE_COLUMNS = ["season", "team", "stadium", "capacity", "total_spectators",
                      "avg_spectators", "occupancy", "matches", "sellouts"]
NUMERIC_COLUMNS = ["capacity", "total_spectators", "avg_spectators", "matches", "sellouts"]


class _PageCells(PageParser):
    """Collects, in document order, the texts of ``td`` cells by class and the
    titles of team links. Script and style content is text, not markup."""

    def __init__(self) -> None:
        super().__init__()
        self.cells: dict[str, list[list[str]]] = {RIGHT: [], CENTRE: [], MAIN: []}
        self.titles: list[str] = []
        self._open: list[tuple[set[str], list[str]]] = []
        self._skip = 0

    def handle_starttag(self, tag, attrs):
        if tag in ("script", "style"):
            self._skip += 1
            return
        a = dict(attrs)
        if tag == "td":
            classes = set((a.get("class") or "").split())
            slot: list[str] = []
            for name in (RIGHT, CENTRE, MAIN):
                if name in classes:
                    self.cells[name].append(slot)
            self._open.append((classes, slot))
        elif tag == "a":
            title, href = a.get("title"), a.get("href") or ""
            if title is not None and TEAM_LINK_MARKER in href:
                self.titles.append(title)

    def handle_endtag(self, tag):
        if tag in ("script", "style"):
            self._skip = max(0, self._skip - 1)
        elif tag == "td" and self._open:
            self._open.pop()

    def handle_data(self, data):
        if self._skip:
            return
        piece = data.strip()
        if piece:
            for _, slot in self._open:
                slot.append(piece)

    def result(self) -> dict:
        joined = {k: ["".join(s) for s in v] for k, v in self.cells.items()}
        return {"r": joined[RIGHT], "z": joined[CENTRE], "h": joined[MAIN], "t": self.titles}


def page_cells(html: str | None) -> dict:
    """The right, centre and main cell texts and team-link titles of one page."""
    if html is None:
        return {"r": None, "z": None, "h": None, "t": None}
    parser = _PageCells()
    parser.feed(html)
    parser.close()
    return parser.result()


CELLS = T.StructType([T.StructField(n, T.ArrayType(T.StringType())) for n in ("r", "z", "h", "t")])


@pandas_udf(CELLS)
def _cells_udf(html: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([page_cells(h) for h in html], columns=["r", "z", "h", "t"])


def extract_attendance(pages: DataFrame) -> DataFrame:
    """One text record per complete page (season = page year + 1); pages
    missing a needed cell or the team link give none; repeats removed."""
    cells = pages.select("year", _cells_udf("html").alias("c"))
    complete = ((F.size("c.r") >= 9) & (F.size("c.z") >= 6)
                & (F.size("c.h") >= 1) & (F.size("c.t") >= 1))
    at = F.get
    records = cells.where(complete).select(
        (F.col("year") + 1).cast("string").alias("season"),
        at("c.t", 0).alias("team"), at("c.h", 0).alias("stadium"),
        at("c.r", 5).alias("capacity"), at("c.r", 6).alias("total_spectators"),
        at("c.r", 7).alias("avg_spectators"), at("c.r", 8).alias("occupancy"),
        at("c.z", 4).alias("matches"), at("c.z", 5).alias("sellouts"))
    return records.dropDuplicates()


def dotted_number(text) -> F.Column:
    """Whole number written with '.' thousands separators ('1.022.500' is
    1022500); '-', blank and any other text give null."""
    t = F.col(text) if isinstance(text, str) else text
    return F.replace(F.trim(t), F.lit("."), F.lit("")).try_cast("bigint")


def typed_attendance(records: DataFrame) -> DataFrame:
    """Attendance records with their counts as numbers."""
    return records.select(
        "season", "team", "stadium",
        *[dotted_number(c).alias(c) if c in NUMERIC_COLUMNS else F.col(c)
          for c in ATTENDANCE_COLUMNS[3:]])
