"""Independent DuckDB reference queries for the jobs, over views named after the data directory's tables.

`<job>.sql` defines a job's expected result. `parts/` holds shared fragments, and `${name}` includes another file.
The library never runs these queries; the tests compare job output against their results.
"""

from __future__ import annotations

from importlib.resources import files
from string import Template

_SQL_DIR = files(__name__)


def has_statement(job_name: str) -> bool:
    """Return whether the job has a reference query. Approximate jobs and fitted models have none."""
    return (_SQL_DIR / f"{job_name}.sql").is_file()


def load_statement(name: str) -> str:
    """Load the SQL for a job or fragment, recursively expanding the fragments it references."""
    directory = _SQL_DIR if has_statement(name) else _SQL_DIR / "parts"
    template = Template((directory / f"{name}.sql").read_text(encoding="utf-8").strip())
    return template.safe_substitute(
        {fragment: load_statement(fragment) for fragment in template.get_identifiers()}
    )
