from tidewater.plans import retail
from tidewater.sources.retail_xml import PIECE_BYTES, cut_document, in_pieces


def test_pieces_share_the_records():
    # made up for the test
    xml = '<?xml version="1.0"?><r a="1"> <ps><p><b>1</b></p><p>é</p><p/></ps><e/><qs k="2"><q>4</q></qs></r>'.encode()
    head = '<?xml version="1.0"?><r a="1"> '
    assert [p.decode() for p in cut_document(xml, 1)] == [
        head + "<ps><p><b>1</b></p></ps></r>", head + "<ps><p>é</p></ps></r>", head + "<ps><p/></ps></r>",
        head + '<qs k="2"><q>4</q></qs></r>']
    assert list(cut_document(xml[:-1], 1)) == [xml[:-1]]
    assert list(cut_document(b"<r/>", 1)) == [b"<r/>"]


def test_long_documents_are_parsed_in_pieces(spark, tmp_path):
    # made-up purchases; the second document is cut off on purpose
    purchases = "".join(f"<purchase><buyer>b</buyer><seller>s{i}</seller><product>p{i % 2}</product></purchase>" for i in range(3000))
    xml = f"<retail><purchases>{purchases}</purchases><persons><person><name>b</name></person></persons></retail>"
    docs = spark.createDataFrame([("b", xml), ("cut", xml[:-9]), ("none", None)], "doc_buyer string, xml string")
    pieces = in_pieces(docs).where("doc_buyer = 'b'").collect()
    assert len(pieces) > 2 and max(len(p.xml) for p in pieces) < 2 * PIECE_BYTES
    rows = retail.xml_entities(docs, str(tmp_path / "out"), ["doc_buyer"]).collect()
    assert sorted(r.seller for r in rows) == sorted(f"s{i}" for i in range(3000))
    assert [r.doc_buyer for r in spark.read.parquet(str(tmp_path / "out/quarantine")).where("doc_buyer = 'cut'").collect()] == ["cut"]
    assert retail.xpath_sellers(docs, "b", "p1").count() == 1500
