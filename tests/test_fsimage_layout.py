import random
from collections import Counter, defaultdict

import pytest

from tidewater.plans import fsimage, fsimage_layout
from tidewater.sources import fsimage_xml as fx
from tidewater.sources.fsimage_layout import fill_blocks


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_equal_trees_by_comparing_whole_contents(spark, folder, request):
    path = request.getfixturevalue(folder)
    parsed = fsimage.parsed_images(spark, path)
    nodes = {(r.image_id, r.id): (r.name, r.type) for r in fx.inodes(parsed).collect()}
    sizes = Counter()
    for r in fx.blocks(parsed).collect():
        sizes[r.image_id, r.inumber] += r.num_bytes
    children = defaultdict(set)
    for r in fx.edges(parsed).collect():
        if (r.image_id, r.child) in nodes:
            children[r.image_id, r.parent].add((r.image_id, r.child))
    known = {}

    def contents(node):
        if node not in known:
            known[node] = tuple(sorted((*nodes[c], sizes[c], contents(c) if nodes[c][1] == "DIRECTORY" else 0) for c in children[node]))
        return known[node]

    equal = defaultdict(list)
    usage = {(r.image_id, r.id): r for r in fsimage.directory_usage_job(spark, path).collect()}
    for node, r in usage.items():
        if r.files:
            equal[contents(node)].append(node)
    expected = sorted((*node, usage[node].files, usage[node].bytes, len(group), *min(group))
                      for group in equal.values() if len(group) > 1 for node in group)
    assert expected and sorted(tuple(r) for r in fsimage_layout.duplicate_trees_job(spark, path).collect()) == expected


def test_order_of_children_and_own_names_do_not_matter(spark):
    def image(first, second, size):  # a made-up image: two directories with the same two files
        files = "".join(f"<inode><id>{i}</id><type>FILE</type><name>{n}</name><blocks><block><id>1</id><numBytes>{b}</numBytes></block>"
                        "</blocks></inode>" for i, n, b in ((4, "a", 5), (5, "b", 6), (6, "b", size), (7, "a", 5)))
        dirs = "".join(f"<inode><id>{i}</id><type>DIRECTORY</type><name>{n}</name></inode>" for i, n in ((1, ""), (2, first), (3, second)))
        return (f"<fsimage><INodeSection>{dirs}{files}</INodeSection><INodeDirectorySection>"
                "<directory><parent>1</parent><child>2</child><child>3</child></directory>"
                "<directory><parent>2</parent><child>4</child><child>5</child></directory>"
                "<directory><parent>3</parent><child>6</child><child>7</child></directory></INodeDirectorySection></fsimage>")

    images = spark.createDataFrame([(1, image("x", "y", 6)), (2, image("y", "z", 7)), (3, "<broken")], "image_id long, xml string")
    found = fsimage_layout.duplicate_trees(fx.parse_images(images)).collect()
    assert sorted(map(tuple, found)) == [(1, 2, 2, 11, 3, 1, 2), (1, 3, 2, 11, 3, 1, 2), (2, 2, 2, 11, 3, 1, 2)]


def test_no_two_merged_files_fit_together(spark, small_dir):
    block = 4_000_000
    plan = fsimage_layout.compaction_plan_job(spark, small_dir, block).collect()
    merged = Counter()
    for r in plan:
        merged[r.image_id, r.parent, r.extension, r.target] += r.bytes
    assert plan and max(merged.values()) <= block
    groups = defaultdict(list)
    for (image, parent, extension, _), size in merged.items():
        groups[image, parent, extension].append(size)
    assert all(sum(sorted(sizes)[:2]) > block for sizes in groups.values() if len(sizes) > 1)
    sizes = Counter()
    for r in fsimage.file_blocks_job(spark, small_dir).collect():
        sizes[r.image_id, r.id] += r.num_bytes
    parents = defaultdict(set)
    for r in fx.edges(fsimage.parsed_images(spark, small_dir)).collect():
        parents[r.image_id, r.child].add(r.parent)
    assert {(r.image_id, r.id): (r.bytes, {r.parent}) for r in plan} == {
        file: (size, parents[file]) for file, size in sizes.items() if 0 < size < block and len(parents[file]) == 1}


def test_files_go_where_they_leave_the_least_room():
    assert fill_blocks([6, 3, 5, 4, 10, 2], 10) == [1, 2, 2, 1, 0, 2]
    rng = random.Random(1)
    sizes = [rng.randint(1, 60) for _ in range(3000)]
    loads = Counter()
    for size, target in zip(sizes, fill_blocks(sizes, 100)):
        loads[target] += size
    assert max(loads.values()) <= 100 and sum(sorted(loads.values())[:2]) > 100
