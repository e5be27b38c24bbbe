"""An HTML parser that no page can stop."""

from __future__ import annotations

from html.parser import HTMLParser

from pitchside.functions.shipping import ship_by_value

ship_by_value(__name__)


class PageParser(HTMLParser):
    """Reads unknown declarations as browsers do: ``<![`` opens a comment that ends at the next ``>``."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        return self.rawdata.find(">", i) + 1 or len(self.rawdata)
