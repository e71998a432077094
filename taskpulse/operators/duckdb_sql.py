"""DuckDB statements that state, independently of Spark, what the reports
return. Tests run each statement over the same Parquet tables (registered
as views named ``task_export``, ``export_files`` and ``report_requests``)
and compare the rows with the Spark job's.

Each report's statement is its own ``.sql`` file beside the code that
computes it (the operators, sources, streaming or plans package). A file may read the shared building blocks ``tasks`` (the cleaned
task table), ``dags`` (the per-DAG summary), ``first_rows`` (each DAG's
first line) and ``outcomes`` (each landed file's publication outcome) and ``runs`` (every
reported task run); it names them on a ``-- uses:`` line and they are prepended as common table
expressions.
"""

from __future__ import annotations

from importlib import resources

# Building blocks and the statement each one is defined by, in the order
# they must be declared.
BLOCKS = (
    ("tasks", "normalize_tasks"),
    ("first_rows", "first_row_per_dag"),
    ("dags", "dag_summary"),
    ("outcomes", "publish_snapshot"),
    ("runs", "run_history"),
)


# Packages holding statements, searched in this order.
PACKAGES = ("taskpulse.operators", "taskpulse.sources", "taskpulse.streaming", "taskpulse.plans")


def _text(name: str) -> str:
    for package in PACKAGES:
        path = resources.files(package).joinpath(f"{name}.sql")
        if path.is_file():
            return path.read_text(encoding="utf-8")
    raise KeyError(f"no statement named {name}")


def _uses(text: str) -> set[str]:
    for line in text.splitlines():
        if line.startswith("-- uses:"):
            return set(line[len("-- uses:"):].split())
    return set()


def _needed(name: str) -> list[str]:
    """Blocks a statement needs, dependencies first."""
    seen: set[str] = set()

    def visit(stmt: str) -> None:
        for block in _uses(_text(stmt)):
            if block not in seen:
                seen.add(block)
                visit(dict(BLOCKS)[block])

    visit(name)
    return [b for b, _ in BLOCKS if b in seen]


def available() -> list[str]:
    """Names of the reports that have a DuckDB statement."""
    names = set()
    for package in PACKAGES:
        names |= {p.name[:-4] for p in resources.files(package).iterdir() if p.name.endswith(".sql")}
    return sorted(names)


def statement(name: str) -> str:
    """Self-contained DuckDB statement for report ``name``."""
    blocks = _needed(name)
    body = _text(name)
    if not blocks:
        return body
    ctes = ",\n".join(f"{b} AS (\n{_text(dict(BLOCKS)[b])}\n)" for b in blocks)
    lines = body.splitlines()
    while lines and (lines[0].startswith("--") or not lines[0].strip()):
        lines.pop(0)
    rest = "\n".join(lines)
    if rest[:5].upper() == "WITH ":
        # The statement's own common table expressions follow the blocks.
        return f"WITH {ctes},\n{rest[5:]}"
    return f"WITH {ctes}\n{rest}"
