import pytest
from pyspark.sql import functions as F

from table_helpers import rows
from tidewater.plans import fsimage, fsimage_changes
from tidewater.sources import fsimage_xml as fx

# A made-up image: root (16385) with a file without blocks, a file with two blocks,
# a directory holding three files and a lone-child directory; an inode repeated in
# another section; names with an entity, blanks and a tab.
COMPACT = (
    "<?xml version=\"1.0\"?><fsimage><INodeSection>"
    "<inode><id>16385</id><type>DIRECTORY</type><name></name><mtime>5</mtime><permission>hdfs:g:0755</permission></inode>"
    "<inode><id>16386</id><type>FILE</type><name>a&amp;b.txt</name><replication>3</replication><mtime>9</mtime>"
    "<atime></atime><preferredBlockSize>128</preferredBlockSize><permission>u6:g:0644</permission></inode>"
    "<inode><id>16387</id><type>FILE</type><name> big.log </name><mtime>9</mtime><permission>u:g:0700</permission>"
    "<blocks><block><id>1</id><genstamp>10</genstamp><numBytes>100</numBytes></block>"
    "<block><id>2</id><genstamp>11</genstamp><numBytes>50</numBytes></block></blocks></inode>"
    "<inode><id>16388</id><type>DIRECTORY</type><name>d</name><mtime>99</mtime><permission>u:g:0700</permission></inode>"
    "<inode><id>16389</id><type>FILE</type><name>f1</name><replication></replication><mtime>1</mtime><permission>u:g:0700</permission>"
    "<blocks><block><id>3</id><genstamp>12</genstamp><numBytes>7</numBytes></block></blocks></inode>"
    "<inode><id>16390</id><type>FILE</type><name>f2\tx</name><mtime>1</mtime><permission>u:g:0700</permission></inode>"
    "<inode><id>16391</id><type>FILE</type><name>f3.log</name><mtime>1</mtime><permission>u:g:0700</permission></inode>"
    "<inode><id>16392</id><type>DIRECTORY</type><name>e</name><mtime>1</mtime><permission>u:g:0700</permission></inode>"
    "<inode><id>16393</id><type>FILE</type><name>g</name><mtime>1</mtime><permission>u:g:0700</permission></inode>"
    "</INodeSection><INodeDirectorySection>"
    "<directory><parent>16385</parent><child>16386</child><child>16387</child><child>16388</child></directory>"
    "<directory><parent>16388</parent><child>16389</child><child>16390</child><child>16391</child><child>16392</child></directory>"
    "<directory><parent>16392</parent><child>16393</child></directory>"
    "</INodeDirectorySection><FileUnderConstructionSection><inode><id>16386</id><name>x</name></inode>"
    "</FileUnderConstructionSection></fsimage>")
INDENTED = COMPACT.replace("<inode>", "\n\t\t<inode>").replace("<directory>", "\n\t<directory>")


@pytest.fixture(scope="module")
def parsed(spark):
    images = spark.createDataFrame(
        [(1, "a/fsimage_1.xml", COMPACT), (2, "a/fsimage_2.xml", INDENTED), (3, "a/fsimage_3.xml", COMPACT[:300])],
        "image_id bigint, file_name string, xml string")
    return fx.parse_images(images)


def test_shredding(parsed):
    inodes = fx.inodes(parsed)
    assert inodes.count() == 18
    one = {r.id: r for r in inodes.where("image_id = 1").collect()}
    assert one[16385].name == "" and one[16385].replication == 0 and one[16385].atime == 0
    assert one[16386].name == "a&b.txt" and one[16387].name == "big.log" and one[16390].name == "f2\tx"
    assert one[16389].replication == 0
    assert rows(fx.inodes(parsed).where("image_id = 2").drop("image_id")) == rows(
        fx.inodes(parsed).where("image_id = 1").drop("image_id"))
    assert fx.blocks(parsed).count() == 6
    assert rows(fx.edges(parsed).where("image_id = 1").drop("image_id")) == [
        (16385, 16386), (16385, 16387), (16385, 16388), (16388, 16389), (16388, 16390),
        (16388, 16391), (16388, 16392), (16392, 16393)]


def test_audits(parsed):
    inodes = fx.inodes(parsed)
    assert rows(fsimage.latest_files(parsed).where("image_id = 1")) == [(1, 16386, "a&b.txt"), (1, 16387, "big.log")]
    assert rows(fsimage.permission_six(inodes).where("image_id = 1")) == [(1, 16386, "a&b.txt")]
    assert rows(fsimage.file_blocks(parsed).where("image_id = 1")) == [
        (1, 16387, "big.log", 1, 100), (1, 16387, "big.log", 2, 50), (1, 16389, "f1", 3, 7)]
    counts = {r.id: r.num_obj for r in fsimage.directory_child_counts(parsed).where("image_id = 1").collect()}
    assert counts == {16385: 3, 16388: 4, 16392: 1}
    crowded = rows(fsimage.crowded_directories(parsed, 2).where("image_id = 1"))
    assert crowded == [(1, 16388, "d", 3)]
    assert fsimage.crowded_directories(parsed, 3).count() == 0


def test_owner_usage(parsed):
    got = rows(fsimage.owner_usage(parsed).where("image_id = 1"))
    assert got == [(1, "u", 5, 157), (1, "u6", 1, 0)]


def test_defaults(parsed):
    got = {r.id: (r.replication, r.preferred_block_size)
           for r in fsimage.inodes_with_defaults(parsed).where("image_id = 1").collect()}
    assert got[16385] == (1, 134217728)
    assert got[16386] == (3, 128)
    assert got[16389] == (None, 134217728)


def test_children_equal_joined_tables(spark, odd_dir):
    parsed = fsimage.parsed_images(spark, odd_dir)
    inodes, edges = fx.inodes(parsed), fx.edges(parsed)
    kinds = inodes.select("image_id", F.col("id").alias("child"), "type")
    counts = edges.join(kinds, ["image_id", "child"], "left").groupBy("image_id", F.col("parent").alias("id")).agg(
        F.count("*").alias("num_obj"), F.count_if(F.col("type") == "FILE").alias("num_files"))
    joined = inodes.join(counts, ["image_id", "id"])
    assert rows(fsimage.directory_child_counts(parsed)) == rows(joined.select("image_id", "id", "name", "num_obj"))
    assert rows(fsimage.crowded_directories(parsed, 2)) == rows(
        joined.where("num_files > 2").select("image_id", "id", "name", "num_files"))


def test_cascade_delete_and_restrict(parsed):
    inodes, blocks, edges = fx.inodes(parsed), fx.blocks(parsed), fx.edges(parsed)
    report, kept_inodes, kept_blocks, kept_edges = fsimage.cascade_delete(
        fx.well_formed(parsed), inodes, blocks, edges, F.col("name").endswith(".log"))
    assert rows(report) == [(1, 2, 2, 2), (2, 2, 2, 2)]
    assert kept_inodes.count() == 14 and kept_blocks.count() == 2 and kept_edges.count() == 12
    changes = inodes.where("id in (16386, 16387, 16388)").select(
        "image_id", F.col("id").alias("old_id"), (F.col("id") + 1000000).alias("new_id"))
    judged, new_inodes = fsimage.restrict_update(inodes, blocks, edges, changes)
    assert all(not r.accepted for r in judged.collect())
    free = inodes.where("id = 16393").select("image_id", F.col("id").alias("old_id"), F.lit(7).cast("bigint").alias("new_id"))
    spark_edges = edges.where("child != 16393")
    judged, new_inodes = fsimage.restrict_update(inodes, blocks, spark_edges, free)
    assert all(r.accepted for r in judged.collect())
    assert new_inodes.where("id = 7").count() == 2


def _standard_parse(images):
    """Shred image documents with the Python standard XML parser."""
    import xml.etree.ElementTree as ET

    def text(el, tag):
        child = el.find(tag)
        return "" if child is None or child.text is None else child.text.strip(" \t\n\r")

    def num(el, tag):
        value = text(el, tag)
        return int(value) if value else 0

    inodes, blocks, edges = [], [], []
    for image_id, xml in images:
        try:
            root = ET.fromstring(xml)
        except ET.ParseError:
            continue
        section = root.find("INodeSection")
        for inode in ([] if section is None else section.findall("inode")):
            inodes.append((image_id, num(inode, "id"), text(inode, "type"), text(inode, "name"),
                           num(inode, "replication"), num(inode, "mtime"), num(inode, "atime"),
                           num(inode, "preferredBlockSize"), text(inode, "permission")))
            holder = inode.find("blocks")
            for block in ([] if holder is None else holder.findall("block")):
                blocks.append((image_id, num(block, "id"), num(inode, "id"), num(block, "genstamp"),
                               num(block, "numBytes")))
        dirs = root.find("INodeDirectorySection")
        for d in ([] if dirs is None else dirs.findall("directory")):
            for child in d.findall("child"):
                edges.append((image_id, num(d, "parent"), int(child.text.strip())))
    return inodes, blocks, edges


def test_shredding_matches_standard_parser(spark, odd_dir):
    from tidewater.session import read_table
    images = read_table(spark, odd_dir, "fs_images")
    parsed = fx.parse_images(images)
    inodes, blocks, edges = _standard_parse([(r.image_id, r.xml) for r in images.collect()])
    assert rows(fx.inodes(parsed)) == sorted(inodes, key=repr)
    assert rows(fx.blocks(parsed)) == sorted(blocks, key=repr)
    assert rows(fx.edges(parsed)) == sorted(edges, key=repr)


def test_defaults_match_standard_parser(spark, odd_dir):
    import xml.etree.ElementTree as ET

    from tidewater.session import read_table
    images = read_table(spark, odd_dir, "fs_images")
    expected = []
    for r in images.collect():
        try:
            root = ET.fromstring(r.xml)
        except ET.ParseError:
            continue
        section = root.find("INodeSection")
        for inode in ([] if section is None else section.findall("inode")):
            def pick(tag, default):
                el = inode.find(tag)
                if el is None:
                    return default
                value = (el.text or "").strip(" \t\n\r")
                return int(value) if value else None
            expected.append((r.image_id, int(inode.find("id").text.strip()),
                             pick("replication", 1), pick("preferredBlockSize", 134217728)))
    got = fsimage.inodes_with_defaults(fx.parse_images(images)).select(
        "image_id", "id", "replication", "preferred_block_size")
    assert rows(got) == sorted(expected, key=repr)


def test_stray_edges_and_unreadable_ids_stop_no_walk(spark):
    odd = COMPACT.replace("<parent>16392</parent>", "<parent>16391</parent>").replace("<id>16390</id>", "<id>x1</id>")
    images = fx.parse_images(spark.createDataFrame([(1, "a", odd)], "image_id bigint, file_name string, xml string"))
    usage = {r.id: r.files for r in fsimage.directory_usage_documents(images).collect()}
    assert usage[16385] == 5 and usage[16392] == 0


def test_changes_between_neighbouring_images(spark):
    moved = (COMPACT.replace("<child>16392</child></directory>", "</directory>")
             .replace("<child>16388</child>", "<child>16388</child><child>16392</child>")
             .replace("<name>f1</name>", "<name>f9</name>").replace("<id>16393</id>", "<id>16394</id>"))
    images = spark.createDataFrame(
        [(5, "a/1", "2024-01-01", COMPACT), (2, "a/2", "2024-01-02", COMPACT[:300]), (1, "a/3", "2024-01-03", moved),
         (7, "a/4", "2024-01-03", moved), (3, "b", "2024-01-02", COMPACT)],
        "image_id bigint, file_name string, taken_at string, xml string")
    found = fsimage_changes.image_changes(fx.well_formed(fx.parse_images(images)))
    assert rows(found) == [(1, 5, 16389, "changed"), (1, 5, 16392, "changed"), (1, 5, 16393, "removed"),
                           (1, 5, 16394, "added")]


def test_changes_match_standard_parser(spark, data_root):
    from tidewater.session import read_table
    folder = f"{data_root}/sf0.01"
    images = read_table(spark, folder, "fs_images").orderBy("taken_at", "image_id").collect()
    expected, last = [], {}
    for image in images:
        inodes, _, edges = _standard_parse([(image.image_id, image.xml)])
        if not inodes:
            continue
        parents = {}
        for _, parent, child in edges:
            parents.setdefault(child, set()).add(parent)
        now = {row[1]: (row[2:], parents.get(row[1])) for row in inodes}
        cluster = image.file_name.split("/")[0]
        if cluster in last:
            before_id, before = last[cluster]
            for inode in now.keys() | before.keys():
                if now.get(inode) != before.get(inode):
                    change = "added" if inode not in before else "removed" if inode not in now else "changed"
                    expected.append((image.image_id, before_id, inode, change))
        last[cluster] = image.image_id, now
    assert expected and rows(fsimage_changes.changes_job(spark, folder)) == sorted(expected, key=repr)
