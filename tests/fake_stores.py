"""Stand-ins for outside stores, made up for the tests. They keep their content in files, so that all tasks share it."""

import os
import pickle
import random
import uuid
from collections import defaultdict


def _put(folder, name, content):
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}.tmp", "wb") as file:
        pickle.dump(content, file)
    os.replace(f"{folder}/{name}.tmp", f"{folder}/{name}")


def _all(folder):
    for name in sorted(os.listdir(folder) if os.path.isdir(folder) else ()):
        if not name.endswith(".tmp"):
            with open(f"{folder}/{name}", "rb") as file:
                yield name, pickle.load(file)


class StagedStore:
    """Keeps staged rows apart from published ones; its first task fails after it has staged its rows."""

    def __init__(self, options):
        self.folder = options["folder"]

    def stage(self, part, rows):
        _put(f"{self.folder}/staged/{part}", uuid.uuid4().hex, rows)
        if not os.path.exists(f"{self.folder}/failed"):
            _put(self.folder, "failed", True)
            raise OSError("lost connection")

    def publish(self, delivery, parts):
        if not os.path.exists(f"{self.folder}/published/{delivery}"):
            _put(f"{self.folder}/published", delivery,
                 [row for part in parts for _, rows in _all(f"{self.folder}/staged/{part}") for row in rows])

    def discard(self, parts):
        pass

    def rows(self):
        return sorted(row for _, rows in _all(f"{self.folder}/published") for row in rows)


class ListStore:
    """A key-value store that logs its commands; commands on lists by place give the same list in any order."""

    def __init__(self, folder):
        self.folder = folder

    def pipeline(self, op, rows):
        _put(f"{self.folder}/{op}", uuid.uuid4().hex, rows)

    def lists(self):
        lengths, content = defaultdict(int), {}
        for _, rows in _all(f"{self.folder}/grow"):
            for key, length in rows:
                lengths[key] = max(lengths[key], length)
        for _, rows in _all(f"{self.folder}/lset"):
            content.update({(key, place): value for key, place, value in rows})
        return {key: [content.get((key, i - n)) for i in range(n)] for key, n in lengths.items()}


class Index:
    """A search index that is often busy, and never takes documents with certain words."""

    def __init__(self, folder):
        self.folder = folder

    def bulk(self, actions):
        reports = []
        for action in actions:
            if "late" in action["_source"]:
                reports.append(("socket_timeout", None))
            elif "odd" in action["_source"]:
                reports.append(("mapping_error", "no such field"))
            elif "busy" in action["_source"] or random.random() < 0.3:
                reports.append(("rejected_execution", None))
            else:
                _put(self.folder, action["_id"], action["_source"])
                reports.append(("created", None))
        return reports

    def documents(self):
        return dict(_all(self.folder))
