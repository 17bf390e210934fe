"""The one small file that says what a state folder holds.

Jobs write their rows into folders of their own.  These count only once the manifest
lists them, and a manifest appears whole or not at all, so a job takes effect at one
moment, whatever it wrote before.  Each change is a new file ``<folder>/<version>.json``;
the highest version counts.

Rows that jobs add to a table lie in the folders listed under the table's name.  Of these,
``MERGED`` that hold equally many additions are merged into one, so a table that was added to
n times is read from some log(n) folders, and each row is copied some log(n) times.
"""

from __future__ import annotations

import copy
import json
from collections.abc import Callable

from acctmend.sources.fs import Fs

MERGED = 8

# committed: the last journal entry that took effect; latest: the same per kind of job;
# jobs: settings of unfinished jobs of several steps; folders: [path, additions] by table.
EMPTY = {"version": 0, "committed": 0, "latest": {}, "jobs": {}, "counters": None, "folders": {}}


class Manifest:
    def __init__(self, fs: Fs, folder: str):
        self._fs, self._folder = fs, folder
        self._own: list[str] = []

    def read(self) -> dict:
        names = [name for name in self._fs.list_files(self._folder) if name.endswith(".json")]
        return json.loads(self._fs.read_text(f"{self._folder}/{names[-1]}")) if names else copy.deepcopy(EMPTY)

    def write(self, content: dict) -> None:
        """Makes ``content``, a changed copy of what ``read`` gave, the current manifest.

        Fails if another job wrote one since.  Versions that this run wrote are removed, but for the last two.
        """
        content = {**content, "version": content["version"] + 1}
        path = f"{self._folder}/{content['version']:09d}.json"
        self._fs.write_once(path, json.dumps(content))
        self._own.append(path)
        while len(self._own) > 2:
            self._fs.remove_file(self._own.pop(0))


def with_folder(folders: list, path: str, merge: Callable[[list[str], int], str]) -> list:
    """``folders`` with one more; ``merge`` writes the rows of several, which hold so many additions, into one."""
    folders = [*folders, [path, 1]]
    while len(folders) >= MERGED and len({n for _, n in folders[-MERGED:]}) == 1:
        last = folders[-MERGED:]
        additions = sum(n for _, n in last)
        folders = [*folders[:-MERGED], [merge([p for p, _ in last], additions), additions]]
    return folders
