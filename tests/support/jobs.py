"""Jobs under test and their required arguments, matching the values assumed by their SQL statements."""

from __future__ import annotations

_RENAMES = [
    ("channels", "Website", "Web Store"),
    ("categories", "Knitwaer", "Knitwear"),
    ("colors", "Ink", "Midnight Ink"),
]
