import pytest

from tidewater.plans.namespace_replay import replay
from tidewater.session import read_table


def _sequential(nodes, requests):
    """Plain one-request-at-a-time replay, the definition the distributed job must match."""
    state = {r.path: r.type for r in nodes}

    def valid(p):
        return p is not None and p.startswith("/") and p != "/" and "//" not in p and not p.endswith("/")

    def parent(p):
        return p.rsplit("/", 1)[0] or "/"

    def st(p):
        return "DIR" if p == "/" else state.get(p)

    def has_kids(p):
        prefix = "/" if p == "/" else p + "/"
        return any(k.startswith(prefix) and "/" not in k[len(prefix):] for k in state)

    out = {}
    for r in sorted(requests, key=lambda r: (r.requested_at, r.request_id)):
        op, p = r.op, r.path
        if op == "create" and p is not None and "/" not in p:
            p = "/" + p
        ok = valid(p)
        par = parent(p) if ok else None
        parent_dir = ok and (par == "/" or st(par) == "DIR")
        if op == "mkdir":
            if st(p) == "DIR":
                o = "exists"
            elif st(p) == "FILE" or not ok:
                o = "invalid"
            elif parent_dir:
                o, state[p] = "created", "DIR"
            elif len([s for s in p.split("/") if s]) == 2 and st(par) is None:
                o, state[par], state[p] = "created", "DIR", "DIR"
            else:
                o = "invalid"
        elif op == "create":
            if p not in (None, "/") and st(p) is not None:
                o = "exists"
            elif ok and parent_dir:
                o, state[p] = "created", "FILE"
            else:
                o = "invalid"
        elif op == "rm":
            o = "deleted" if ok and st(p) == "FILE" else "invalid"
            if o == "deleted":
                del state[p]
        elif op == "rmdir":
            if ok and st(p) == "DIR" and not has_kids(p):
                o = "deleted"
                del state[p]
            else:
                o = "not empty" if ok and st(p) == "DIR" else "invalid"
        elif op == "ls":
            o = ("ok" if has_kids(p) else "empty") if (p == "/" or st(p) == "DIR") else "invalid"
        else:
            o = "invalid"
        out[r.request_id] = o
    return out, sorted(state)


def test_replay_matches_sequential(spark, small_dir):
    nodes, requests = read_table(spark, small_dir, "ns_nodes"), read_table(spark, small_dir, "ns_requests")
    outcomes, namespace = replay(nodes, requests)
    expected, paths = _sequential(nodes.collect(), requests.collect())
    assert {r.request_id: r.outcome for r in outcomes.collect()} == expected
    assert sorted(r.path for r in namespace.collect()) == paths


@pytest.mark.parametrize("first_id", [0, 2 ** 53, 2 ** 63 - 20, -2 ** 63])
def test_replay_sees_earlier_changes(spark, first_id):
    # made-up log: each request depends on the one before it
    nodes = spark.createDataFrame([("/a", "/", "a", "DIR", "i1", None)],
                                  "path string, parent string, name string, type string, id string, content string")
    log = [(1, "mkdir", "/a/b", None), (2, "create", "/a/b/f", "x"), (3, "rmdir", "/a/b", None),
           (4, "rm", "/a/b/f", None), (5, "rmdir", "/a/b", None), (6, "create", "/a/b/f", None),
           (7, "mkdir", "/z/y", None), (8, "ls", "/z", None), (9, "rmdir", "/a", None)]
    import datetime as dt
    requests = spark.createDataFrame(
        [(first_id + i, op, p, c, dt.datetime(2023, 1, 1, 0, 0, i)) for i, op, p, c in log],
        "request_id bigint, op string, path string, content string, requested_at timestamp")
    outcomes, namespace = replay(nodes, requests)
    got = [r.outcome for r in outcomes.orderBy("request_id").collect()]
    assert got == ["created", "created", "not empty", "deleted", "deleted", "invalid", "created", "ok", "deleted"]
    assert sorted(r.path for r in namespace.collect()) == ["/z", "/z/y"]
