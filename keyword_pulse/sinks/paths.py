"""Folder names of partitioned outputs."""

from __future__ import annotations

# Characters Spark escapes in partition folder names, as %XX.
_ESCAPED = set('"#%\'*/:=?\\\x7f{[]^')


def partition_dir(column: str, value: str) -> str:
    """``column=value`` with the value escaped the way Spark writes it."""
    out = []
    for ch in value:
        if ch in _ESCAPED or ord(ch) < 0x20:
            out.append(f"%{ord(ch):02X}")
        else:
            out.append(ch)
    return f"{column}={''.join(out)}"
