"""A crash-recoverable commit protocol for swapping files in a directory.

Spark writes new files to a staging directory. A manifest listing the moves is written there, and
the moves are then applied. A failure before the manifest is written changes nothing; after that
point, the next swap completes the interrupted one.

Only files written by this run are ever deleted. Any other file removed from a table is moved to
``_retired`` for the storage owner to clean up.
"""

import threading
import uuid
from collections.abc import Collection, Mapping
from concurrent.futures import ThreadPoolExecutor
from posixpath import basename, dirname

from firstlight.sources.files import Folder

RETIRED_DIR = "_retired"

# Run ID included in the name of every file and staging directory this process creates.
RUN = uuid.uuid4().hex[:16]

_STAGING_DIR = "_drafts"
_MANIFEST_FILE = "moves.json"
_MOVE_THREADS = 8
_swap_lock = threading.RLock()
_owned_partition_dirs: set[tuple[str, str]] = set()


def new_staging_name() -> str:
    """Return a unique name for a staging directory."""
    return f"{_STAGING_DIR}/{RUN}-{uuid.uuid4().hex[:12]}"


def swap(
    root: Folder,
    staging_dir: str,
    additions: Mapping[str, str],
    removals: Collection[str],
) -> None:
    """Move staged ``additions`` to their target paths and remove the files in ``removals``."""
    with _swap_lock:
        if len(additions) + len(removals) > 1:
            root.publish_json(
                f"{staging_dir}/{_MANIFEST_FILE}", [additions, sorted(removals)]
            )
        _apply_swap(root, staging_dir, additions, removals)


def recover_interrupted_swaps(root: Folder) -> None:
    """Complete every swap that was interrupted after its manifest was written."""
    with _swap_lock:
        for staging_dir in (
            f"{_STAGING_DIR}/{name}" for name in root.names_in(_STAGING_DIR)
        ):
            if root.exists(f"{staging_dir}/{_MANIFEST_FILE}"):
                _apply_swap(
                    root,
                    staging_dir,
                    *root.read_json(f"{staging_dir}/{_MANIFEST_FILE}"),
                )


def _apply_swap(
    root: Folder,
    staging_dir: str,
    additions: Mapping[str, str],
    removals: Collection[str],
) -> None:
    def commit_file(path: str) -> None:
        if root.exists(path):
            root.move(path, additions[path])

    def delete_or_retire(path: str) -> None:
        if RUN in basename(path):
            root.remove(path)
        elif root.exists(path):
            root.move(path, f"{RETIRED_DIR}/{path}")

    for folder in set(map(dirname, additions.values())):
        if "=" in basename(folder) and not root.exists(folder):
            _owned_partition_dirs.add((root.path, folder))
    with ThreadPoolExecutor(_MOVE_THREADS) as pool:
        list(pool.map(commit_file, additions))
        list(pool.map(delete_or_retire, removals))
    for folder in set(map(dirname, removals)):
        if (root.path, folder) in _owned_partition_dirs and not root.names_in(folder):
            root.remove(folder)
    delete_or_retire(staging_dir)
