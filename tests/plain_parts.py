"""Pure-Python reference implementation for rendering report rows and packing them into parts."""

import html
import re

from shiftledger.functions.text import EVENT_BASE_URL


def pack_sequentially(rows: list[tuple], max_bytes: int) -> list[tuple]:
    """Pack ordered ``(name, text)`` rows into size-limited ``(first, last, text)`` parts."""
    parts = []
    for name, text in rows:
        while text:
            chunk = text.encode()[:max_bytes].decode(errors="ignore")
            text = text[len(chunk) :]
            if parts and len((parts[-1][2] + chunk).encode()) <= max_bytes:
                parts[-1] = (parts[-1][0], name, parts[-1][2] + chunk)
            else:
                parts.append((name, name, chunk))
    return parts


def render_cell_html(value: str) -> str:
    escaped = html.escape(value, quote=False).replace('"', "&quot;")
    link_pattern = re.escape(EVENT_BASE_URL) + "([0-9]{1,18})(?![0-9])"
    return re.sub(
        link_pattern, r'<a href="\g<0>" target="_blank">Event = \1</a>', escaped
    )


def render_row_html(line: str, cells: list[str]) -> str:
    return (
        "<tr>"
        + "".join(f"<td>{render_cell_html(cell)}</td>" for cell in [line, *cells])
        + "</tr>"
    )
