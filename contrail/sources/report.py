"""Report export: each named section becomes its own dataset."""

from __future__ import annotations

from urllib.parse import quote

from pyspark.sql import DataFrame


def section_dir(name: str) -> str:
    """Folder name for a section: spaces become ``_`` (``Extreme Departure Delay`` ->
    ``Extreme_Departure_Delay``), other characters unsafe in paths are
    percent-encoded. Different names give different folders."""
    return quote(name, safe="").replace("_", "%5F").replace("%20", "_")


def export_report(sections: dict[str, DataFrame], path: str, fmt: str = "csv",
                  mode: str = "overwrite") -> dict[str, str]:
    """Write each section to ``<path>/<section>`` with a header row and no
    index column; return the section-to-folder mapping.

    Sections are small result tables, so each is written as one file.
    """
    written = {}
    for name, df in sections.items():
        target = f"{path.rstrip('/')}/{section_dir(name)}"
        writer = df.coalesce(1).write.mode(mode).format(fmt)
        if fmt == "csv":
            writer = writer.option("header", True)
        writer.save(target)
        written[name] = target
    return written
