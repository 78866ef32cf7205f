import pytest

from table_helpers import duck, rows
from tidewater.plans import namespace
from tidewater.session import read_table
from tidewater.sources.tree_json import read_tree_documents

NODE = "path string, parent string, name string, type string, id string, content string"
REQ = "request_id bigint, op string, path string, content string"


@pytest.fixture(scope="module")
def nodes(spark):
    # made-up namespace: '/a' holds a.txt, a.csv, sub-directory b and empty directory e;
    # '/a-b' sorts between '/a' children and '/a/b' in plain text order
    data = [("/a", "/", "a", "DIR"), ("/a/a.txt", "/a", "a.txt", "FILE"), ("/a/a.csv", "/a", "a.csv", "FILE"),
            ("/a/b", "/a", "b", "DIR"), ("/a/b/c", "/a/b", "c", "FILE"), ("/a/e", "/a", "e", "DIR"),
            ("/a-b", "/", "a-b", "DIR"), ("/1bad", "/", "1bad", "DIR"), ("/1bad/x", "/1bad", "x", "FILE"),
            ("/top.txt", "/", "top.txt", "FILE")]
    return spark.createDataFrame([(p, par, n, t, "id" + p, "c" if t == "FILE" else None) for p, par, n, t in data], NODE)


def _req(spark, op, paths):
    return spark.createDataFrame([(i + 1, op, p, "x%d" % i) for i, p in enumerate(paths)], REQ)


def test_reads(spark, nodes):
    assert rows(namespace.empty_directories(nodes)) == [("/a-b",), ("/a/e",)]
    reqs = _req(spark, "ls", ["/a", "/a/e", "/a/a.txt", "/nope", "", None, "/", "/a/"])
    got = {}
    for r in namespace.list_directories(nodes, reqs).collect():
        got.setdefault(r.request_id, set()).add((r.entry, r.status))
    assert got[1] == {("a.txt", "ok"), ("a.csv", "ok"), ("/b", "ok"), ("/e", "ok")}
    assert got[2] == {(None, "empty")}
    assert got[3] == got[4] == got[5] == got[6] == got[8] == {(None, "invalid")}
    assert got[7] == {("/a", "ok"), ("/a-b", "ok"), ("/1bad", "ok"), ("top.txt", "ok")}
    ex = {r.path: (r.is_dir, r.is_file) for r in namespace.exists(nodes, _req(spark, "ls", ["/a", "/a/a.txt", "/", "/a/"])).collect()}
    assert ex == {"/a": (True, False), "/a/a.txt": (False, True), "/": (True, False), "/a/": (False, False)}
    parts = {r.path: tuple(r)[1:] for r in namespace.path_parts(nodes).collect()}
    assert parts["/a/b/c"] == ("/a/b", "c", "a", 3, "c", True)
    assert parts["/a/a.txt"][4] == "a" and parts["/a"][0] == "/"


def test_mkdir(spark, nodes):
    reqs = _req(spark, "mkdir", ["/a/new", "/a", "/a/a.txt", "/z/y", "/z/y", "/q/r/s", "/a/a.txt/x", "/a//b", "rel", None])
    outcomes, ns = namespace.mkdir(nodes, reqs)
    assert [r.outcome for r in outcomes.orderBy("request_id").collect()] == [
        "created", "exists", "invalid", "created", "created", "invalid", "invalid", "invalid", "invalid", "invalid"]
    added = {r.path: r.parent for r in ns.join(nodes.select("path"), "path", "left_anti").collect()}
    assert added == {"/a/new": "/a", "/z/y": "/z", "/z": "/"}


def test_create_rm_rmdir(spark, nodes):
    reqs = spark.createDataFrame([(1, "create", "/a/n.txt", "one"), (2, "create", "/a/n.txt", "two"),
                                  (3, "create", "top.txt", None), (4, "create", "new.txt", "z"),
                                  (5, "create", "/a/a.txt/q", None), (6, "create", "/nope/q", None)], REQ)
    outcomes, ns = namespace.create_files(nodes, reqs)
    assert [r.outcome for r in outcomes.orderBy("request_id").collect()] == [
        "created", "created", "exists", "created", "invalid", "invalid"]
    added = {r.path: r.content for r in ns.join(nodes.select("path"), "path", "left_anti").collect()}
    assert added == {"/a/n.txt": "one", "/new.txt": "z"}
    outcomes, ns = namespace.remove_files(nodes, _req(spark, "rm", ["/a/a.txt", "/a/a.txt", "/a", "/zz"]))
    assert [r.outcome for r in outcomes.orderBy("request_id").collect()] == ["deleted", "deleted", "invalid", "invalid"]
    assert ns.count() == 9
    outcomes, ns = namespace.remove_directories(nodes, _req(spark, "rmdir", ["/a/e", "/a", "/a/a.txt", "/", None]))
    assert [r.outcome for r in outcomes.orderBy("request_id").collect()] == [
        "deleted", "not empty", "invalid", "invalid", "invalid"]
    assert ns.count() == 9


def test_outline_order_and_exclusion(spark, nodes):
    lines, excluded = namespace.outline_lines(nodes)
    got = [r.line for r in lines.orderBy("line_no").collect()]
    assert got == ["<root>", "\t<a>", "\t\t<a.csv/>", "\t\t<a.txt/>", "\t\t<b>", "\t\t\t<c/>", "\t\t</b>",
                   "\t\t<e>", "\t\t</e>", "\t</a>", "\t<a-b>", "\t</a-b>", "\t<top.txt/>", "</root>"]
    assert [r.line_no for r in lines.orderBy("line_no").collect()] == list(range(1, 15))
    assert rows(excluded) == [("/1bad", "illegal name"), ("/1bad/x", "under an illegal name")]


def test_empty_directories_match_duckdb(spark, odd_dir):
    got = rows(namespace.empty_directories(read_table(spark, odd_dir, "ns_nodes")))
    assert got == sorted(duck(odd_dir).execute(namespace.EMPTY_DIRECTORIES_SQL).fetchall(), key=repr)


def test_flatten_round_trip(spark, nodes):
    # made-up nested documents mirroring the fixture nodes under '/a'
    doc = ('{"type":"DIR","name":"a","id":"id/a","children":{'
           '"a.txt":{"type":"FILE","name":"a.txt","id":"id/a/a.txt","content":"c","children":{}},'
           '"b":{"type":"DIR","name":"b","id":"id/a/b","children":{'
           '"c":{"type":"FILE","name":"c","id":"id/a/b/c","content":"c"}}}}}')
    flat = read_tree_documents(spark.createDataFrame([(doc,), (None,)], "json string"))
    expected = nodes.where("path in ('/a', '/a/a.txt', '/a/b', '/a/b/c')")
    assert rows(flat) == rows(expected)


def test_deep_and_wide_trees_are_flattened_whole(spark):
    deep = '{"type":"FILE","name":"end","id":"0"}'
    for _ in range(300):
        deep = f'{{"type":"DIR","name":"d","id":"1","children":{{"k":{deep}}}}}'
    wide = ",".join(f'"{i}":{{"name":"{i}","type":"FILE"}}' for i in range(25_000))
    wide = f'{{"type":"DIR","name":"w","children":{{{wide}}}}}'
    flat = read_tree_documents(spark.createDataFrame([(deep,), (wide,)], "json string"))
    assert flat.count() == 301 + 25_001 == flat.select("path").distinct().count()
    assert flat.where("name = 'end'").first().path == "/d" + "/k" * 300


def test_outline_matches_a_plain_walk(spark, small_dir):
    import re
    nodes = read_table(spark, small_dir, "ns_nodes")
    table = [(r.path, r.parent, r.name, r.type) for r in nodes.collect()]
    kids = {}
    for path, parent, name, kind in table:
        kids.setdefault(parent, []).append((name, path, kind))
    legal = re.compile(r"^[^\W\d][\w.\-]*$")

    def ok(name):
        return bool(legal.match(name)) and not name.lower().startswith("xml") and all(
            ch.isalnum() or ch in "_-." for ch in name)

    expected = ["<root>"]

    def visit(parent, depth):
        for name, path, kind in sorted(kids.get(parent, []), key=lambda k: k[0]):
            if not ok(name):
                continue
            if kind == "DIR":
                expected.append("\t" * depth + f"<{name}>")
                visit(path, depth + 1)
                expected.append("\t" * depth + f"</{name}>")
            else:
                expected.append("\t" * depth + f"<{name}/>")

    visit("/", 1)
    expected.append("</root>")
    lines, _ = namespace.outline_lines(nodes)
    assert [r.line for r in lines.orderBy("line_no").collect()] == expected
