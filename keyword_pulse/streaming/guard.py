"""Refuse to resume a checkpoint made for another configuration."""

from __future__ import annotations

import hashlib
import json
import uuid

from pyspark.sql import SparkSession

from keyword_pulse.functions.keywords import KeywordList
from keyword_pulse.functions.lexicon import Lexicon
from keyword_pulse.session import list_dirs, read_text, write_text

_NAME, _OWNER = "_tracking_config.json", "_tracking_run"


def fingerprint(job: str, keywords: KeywordList | None, lexicon: Lexicon | None, **extra) -> str:
    body = {
        "job": job,
        "keywords": list(keywords) if keywords is not None else None,
        "lexicon": [list(lexicon.positive), list(lexicon.negative)] if lexicon is not None else None,
        **extra,
    }
    text = json.dumps(body, sort_keys=True, ensure_ascii=False)
    return json.dumps({"sha256": hashlib.sha256(text.encode()).hexdigest(), "config": body}, ensure_ascii=False)


def check_checkpoint(spark: SparkSession, checkpoint: str, fp: str, out: str | None = None) -> None:
    """Record the configuration in a new checkpoint and tie the output folder to it; raise if either differs.

    Saved counts mean "posts of these keywords under this lexicon"; resuming
    them with another list or lexicon would mix two meanings.  Micro-batches
    are numbered from 0 in every checkpoint, so a second one in the same
    output folder would mix its results with old ones.
    """
    path = f"{checkpoint.rstrip('/')}/{_NAME}"
    owner_path = f"{out.rstrip('/')}/{_OWNER}" if out else None
    owner = read_text(spark, owner_path) if owner_path else None
    seen = read_text(spark, path)
    if seen is None:
        if owner is not None:
            raise ValueError(f"output folder {out} belongs to another checkpoint; start a new folder with a new checkpoint")
        run = uuid.uuid4().hex
        write_text(spark, path, json.dumps({**json.loads(fp), "run": run}, ensure_ascii=False))
    else:
        known = json.loads(seen)
        if known["sha256"] != json.loads(fp)["sha256"]:
            raise ValueError(
                f"checkpoint {checkpoint} was made for another keyword list or lexicon; start a new checkpoint and output folder"
            )
        run = known.get("run", "")
        begun = "offsets" in list_dirs(spark, checkpoint)
        if out and (owner != run if owner is not None else begun):
            raise ValueError(f"checkpoint {checkpoint} writes to another output folder than {out}")
    if owner_path and owner is None:
        write_text(spark, owner_path, run)
