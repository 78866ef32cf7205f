import datetime as dt

from table_helpers import rows
from tidewater.plans import books
from tidewater.sources import books as src

# Made-up book records: braces and quotes inside strings, objects with nothing between
# them, an absent title, an empty category, and a file cut off mid-object.
BODY_A = ('{"_id": 1, "title": "A {b} \\"c\\"", "isbn": "0012345678", "pageCount": 3,\n'
          ' "publishedDate": {"$date": "2013-02-19T00:00:00.000-0700"}, "authors": ["X, Y", ""], "categories": []}'
          '{"_id": 2, "isbn": "", "publishedDate": {"$date": "2011-01-14T10:00:00.000+0130"},'
          ' "shortDescription": "a, b", "categories": [""]}\n\n')
BODY_B = '{"_id": 3, "title": "ok"}  {"_id": 4, "title": "cut'


def test_split_and_parse(spark):
    files = spark.createDataFrame([("a.json", BODY_A), ("b.json", BODY_B)], "file_name string, body string")
    parsed, cut = books.books_from_files(files)
    got = {(r.file_name, r.ordinal): r for r in parsed.collect()}
    assert set(got) == {("a.json", 1), ("a.json", 2), ("b.json", 1)}
    one = got[("a.json", 1)]
    assert one.title == 'A {b} "c"' and one.isbn == "0012345678" and one.authors == ["X, Y", ""]
    utc = dt.timezone.utc
    assert one.categories == [] and one.published_at.timestamp() == dt.datetime(2013, 2, 19, 7, 0, tzinfo=utc).timestamp()
    two = got[("a.json", 2)]
    assert two.title is None and two.isbn == ""
    assert two.published_at.timestamp() == dt.datetime(2011, 1, 14, 8, 30, tzinfo=utc).timestamp()
    assert rows(cut) == [("b.json", 1, 27)]


def test_typed_csv_round_trip(spark, tmp_path):
    files = spark.createDataFrame([("a.json", BODY_A), ("b.json", BODY_B)], "file_name string, body string")
    parsed, _ = books.books_from_files(files)
    cells = {r.ordinal: r for r in src.export_cells(parsed).where("file_name = 'a.json'").collect()}
    assert cells[1].authors == '[{"S":"X, Y"},{"S":""}]' and cells[1].categories == "[]"
    assert cells[1].published_date == '{"$date":{"S":"2013-02-19T00:00:00.000-0700"}}'
    assert cells[2].short_description == '"a, b"' and cells[2].title == ""
    src.write_typed_csv(src.export_cells(parsed), str(tmp_path / "csv"))
    header = spark.read.text(str(tmp_path / "csv")).first().value
    assert header.startswith('"_id","authors","categories"')
    back = src.read_typed_csv(spark, str(tmp_path / "csv"))
    expected = [tuple(None if v == "" else v for v in r) for r in parsed.select(*src.BOOK_COLUMNS).collect()]
    assert rows(back) == sorted(expected, key=repr)


def test_split_matches_python_decoder(spark, small_dir):
    import json

    from tidewater.session import read_table
    files = read_table(spark, small_dir, "book_files")
    expected = []
    for r in files.collect():
        body, pos, ordinal = r.body, 0, 0
        decoder = json.JSONDecoder()
        while True:
            while pos < len(body) and body[pos] in " \t\n\r":
                pos += 1
            if pos >= len(body):
                break
            try:
                obj, pos = decoder.raw_decode(body, pos)
            except json.JSONDecodeError:
                break
            ordinal += 1
            expected.append((r.file_name, ordinal, obj.get("_id"), obj.get("title"), obj.get("isbn"),
                             obj.get("authors"), obj.get("categories")))
    parsed, _ = books.books_from_files(files)
    got = parsed.select("file_name", "ordinal", "id", "title", "isbn", "authors", "categories")
    assert rows(got) == sorted(expected, key=repr)


def test_export_cells_match_python_json(spark, odd_dir):
    import datetime as dt
    import json

    from tidewater.session import read_table
    files = read_table(spark, odd_dir, "book_files")
    parsed, _ = books.books_from_files(files)
    cells = {(r.file_name, r.ordinal): r for r in src.export_cells(parsed).collect()}
    instants = {(r.file_name, r.ordinal): r.published_at for r in parsed.collect()}

    def text(v):
        if v is None:
            return ""
        return f'"{v}"' if "," in v else v

    def tagged(items):
        return "" if items is None else json.dumps([{"S": x} for x in items], separators=(",", ":"),
                                                   ensure_ascii=False)

    decoder = json.JSONDecoder()
    checked = 0
    for r in files.collect():
        body, pos, ordinal = r.body, 0, 0
        while True:
            while pos < len(body) and body[pos] in " \t\n\r":
                pos += 1
            if pos >= len(body):
                break
            try:
                obj, pos = decoder.raw_decode(body, pos)
            except json.JSONDecodeError:
                break
            ordinal += 1
            got = cells[(r.file_name, ordinal)]
            date_text = (obj.get("publishedDate") or {}).get("$date")
            expected_date = "" if date_text is None else json.dumps(
                {"$date": {"S": date_text}}, separators=(",", ":"), ensure_ascii=False)
            assert got.authors == tagged(obj.get("authors"))
            assert got.categories == tagged(obj.get("categories"))
            assert got.published_date == expected_date
            assert got.title == text(obj.get("title"))
            assert got.long_description == text(obj.get("longDescription"))
            assert got.short_description == text(obj.get("shortDescription"))
            assert got.isbn == text(obj.get("isbn"))
            assert got.page_count == ("" if obj.get("pageCount") is None else str(obj["pageCount"]))
            if date_text is not None:
                instant = dt.datetime.strptime(date_text, "%Y-%m-%dT%H:%M:%S.%f%z")
                # collected timestamps are naive local times of this process
                assert instants[(r.file_name, ordinal)].timestamp() == instant.timestamp()
            checked += 1
    assert checked == len(cells)


def test_keyed_table_keeps_the_last_record_whole(spark, tmp_path):
    from tidewater.plans import books
    files = [("b.json", '{"_id": 1, "title": "late"}{"title": "no id"}'),
             ("a.json", '{"_id": 1, "title": "early", "isbn": "5"}{"_id": 2}{"_id": 2, "isbn": "7"}')]
    spark.createDataFrame(files, "file_name string, body string").write.parquet(str(tmp_path / "book_files.parquet"))
    found = books.keyed_table_job(spark, str(tmp_path), str(tmp_path / "out"))
    assert sorted((r.id, r.file_name, r.title, r.isbn) for r in found.collect()) == [
        (1, "b.json", "late", None), (2, "a.json", None, "7")]
    assert spark.read.parquet(str(tmp_path / "out" / "without_id")).count() == 1


def test_objects_of_a_long_file_are_passed_on_in_chunks(monkeypatch):
    import pyarrow as pa

    from tidewater.sources import books as src

    monkeypatch.setattr(src, "_CHUNK", 10)
    files = pa.RecordBatch.from_pydict({"file_name": ["a", "b"], "body": ['{"_id": 1} {"_id": 2}\n{"_id": 3} {"_i', ""]})  # made up, cut off
    batches = list(src._split_objects(iter([files])))
    assert [b.num_rows for b in batches] == [1, 1, 1, 1]
    assert pa.Table.from_batches(batches).to_pylist()[2:] == [
        {"file_name": "a", "ordinal": 3, "raw": '{"_id": 3}', "cut_at": None}, {"file_name": "a", "ordinal": 4, "raw": None, "cut_at": 33}]


def test_few_book_files_are_held_at_once(spark, tmp_path, monkeypatch):
    def split(batches, most=books.FILES_PER_BATCH, split=src._split_objects):
        for batch in batches:
            if batch.num_rows > most:
                raise ValueError(f"{batch.num_rows} files at once")
            yield from split(iter([batch]))

    monkeypatch.setattr(src, "_split_objects", split)
    files = spark.createDataFrame([(f"{i}.json", f'{{"_id": {i}}}') for i in range(300)], "file_name string, body string")
    files.coalesce(1).write.parquet(str(tmp_path / "book_files.parquet"))
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert books.typed_csv_export_job(spark, str(tmp_path)).count() == 300
    assert books.keyed_table_job(spark, str(tmp_path)).count() == 300
    assert spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch") == before
