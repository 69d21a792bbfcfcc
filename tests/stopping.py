"""Fault injection helpers that simulate a node failure partway through a run."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from urllib.parse import urlparse

import pytest

from cabstand.sources.catalog import Table
from cabstand.sources.warehouse import Warehouse


def get_warehouse_path(warehouse: Warehouse) -> Path:
    return Path(urlparse(warehouse.root).path)


@contextmanager
def stopped(moment: str, method: str, table: Table) -> Iterator[None]:
    """Inject a failure ``before`` or ``after`` a warehouse call on ``table`` and assert that the block raises it."""
    original_method = getattr(Warehouse, method)

    def inject_failure(warehouse, target_table, *args):
        if target_table.name != table.name:
            return original_method(warehouse, target_table, *args)
        if moment == "after":
            original_method(warehouse, target_table, *args)
        raise RuntimeError("stopped for the test")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Warehouse, method, inject_failure)
        with pytest.raises(Exception, match="stopped for the test"):
            yield


def delete_last_checkpoint_commits(warehouse: Warehouse) -> None:
    """Delete each stream's latest checkpoint commit, leaving its last batch written but uncommitted."""
    for commits_dir in get_warehouse_path(warehouse).glob("_checkpoints/*/*/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)
