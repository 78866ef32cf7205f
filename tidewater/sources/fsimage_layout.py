"""Directory contents of each image compared and laid out inside the task that holds it."""

from __future__ import annotations

import hashlib
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame

from tidewater.executor import ship_by_value
from tidewater.sources.fsimage_walk import _tree_arrays, _usage_rows, _walk_tree

TREE_SCHEMA = "image_id bigint, id bigint, files bigint, bytes bigint, contents binary"
PLAN_SCHEMA = "image_id bigint, id bigint, parent bigint, extension string, bytes bigint, target bigint"


def content_digests(nodes: dict[int, tuple[str, str]], children: dict[int, set[int]], sizes: Counter) -> dict[int, bytes]:
    """A digest of everything below each directory, the same for directories with equal contents:
    names, types and bytes of all children and, for directories, their own contents. A directory
    inside itself, which only a damaged image has, counts as empty there."""
    digests: dict[int, bytes] = {}
    for top in nodes:
        stack = [top] if nodes[top][0] == "DIRECTORY" else []
        opened = set(stack)
        while stack:
            node = stack[-1]
            below = [c for c in children.get(node, ()) if nodes[c][0] == "DIRECTORY" and c not in digests and c not in opened]
            if below:
                stack += below[:1]
                opened.update(below[:1])
                continue
            entries = sorted(repr((nodes[c][1], nodes[c][0], sizes[c], digests.get(c) if nodes[c][0] == "DIRECTORY" else None)).encode()
                             for c in children.get(node, ()))
            digests[node] = hashlib.sha256(b"".join(hashlib.sha256(entry).digest() for entry in entries)).digest()
            stack.pop()
    return digests


def _digest_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for images in batches:
        for at in range(len(images)):
            image = images.iloc[at:at + 1]
            usage = next(_usage_rows(iter([image])))
            ids, types, names, parents, edges, sizes = (image[c].iloc[0] for c in (
                "ids", "types", "names", "parents", "children", "sizes"))
            kinds = {int(i): (t, n) for i, t, n in zip(reversed(ids), reversed(types), reversed(names))}
            reached = {row[0] for row in _walk_tree(ids, types, names, parents, edges)}
            nodes = {i: kinds[i] for i in reached}
            children: dict[int, set[int]] = defaultdict(set)
            for parent, child in zip(map(int, parents), map(int, edges)):
                if parent in nodes and child in nodes:
                    children[parent].add(child)
            bytes_of: Counter = Counter()
            for i, size in zip(ids, sizes):
                bytes_of[int(i)] += int(size)
            digests = content_digests(nodes, children, bytes_of)
            usage["contents"] = [digests[i] for i in usage["id"]]
            yield usage.drop(columns="direct_children")


def directory_digests(parsed: DataFrame) -> DataFrame:
    """Files, bytes and a digest of the contents of every reachable directory."""
    return _tree_arrays(parsed, with_sizes=True).mapInPandas(_digest_rows, TREE_SCHEMA)


def fill_blocks(sizes: list[int], block: int) -> list[int]:
    """A number for each file, equal for files merged into one of at most ``block`` bytes. Each
    goes where it leaves the least room, and to a new one only if it fits nowhere, so no two
    merged files fit together."""
    room: list[tuple[int, int]] = []
    targets = [0] * len(sizes)
    made = 0
    for at in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        found = bisect_left(room, (sizes[at], -1))
        if found == len(room):
            left, target = block, made
            made += 1
        else:
            left, target = room.pop(found)
        targets[at] = target
        insort(room, (left - sizes[at], target))
    return targets


def small_file_targets(parsed: DataFrame, block: int) -> DataFrame:
    """Every file of 1 to ``block`` - 1 bytes that lies in exactly one directory, with the number of
    the file it is merged into. Merged files share image, directory and extension."""
    def plan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for images in batches:
            for image_id, ids, types, names, parents, children, sizes in images.itertuples(index=False):
                parents_of: dict[int, set[int]] = defaultdict(set)
                for parent, child in zip(parents, children):
                    parents_of[int(child)].add(int(parent))
                size_of: Counter = Counter()
                files: dict[int, str] = {}
                for i, kind, name, size in zip(ids, types, names, sizes):
                    size_of[int(i)] += int(size)
                    if kind == "FILE":
                        files.setdefault(int(i), name)
                groups = defaultdict(list)
                for i, name in files.items():
                    if 0 < size_of[i] < block and len(parents_of[i]) == 1:
                        groups[min(parents_of[i]), name.rpartition(".")[2] if "." in name else ""].append(i)
                rows = [(image_id, i, parent, extension, size_of[i], target) for (parent, extension), members in groups.items()
                        for i, target in zip(members, fill_blocks([size_of[i] for i in members], block))]
                yield pd.DataFrame(rows, columns=["image_id", "id", "parent", "extension", "bytes", "target"]).astype(
                    {c: "int64" for c in ("image_id", "id", "parent", "bytes", "target")})

    return _tree_arrays(parsed, with_sizes=True).mapInPandas(plan, PLAN_SCHEMA)


ship_by_value(__name__)
