"""Reference SQL for DuckDB over the same tables, one file per result.

Each ``<name>.sql`` beside this module states what the job of the same name
returns, over tables registered as views under their names.  A file may
embed another result as ``@other@``; ``reference_sql`` inlines it.  The
test suite compares each job with its file.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def reference_sql(name: str) -> str:
    text = (_HERE / f"{name}.sql").read_text()
    return re.sub(r"@(\w+)@", lambda m: reference_sql(m.group(1)), text)
