from menucast.llm.components import connected_components


def test_chains_stars_and_cycles(spark):
    links = [(i, i + 1) for i in range(100, 130)] + [(1, i) for i in range(2, 60)] + [(200, 201), (201, 202), (202, 200), (7, 7)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {i: 100 for i in range(100, 131)} | {i: 1 for i in range(1, 60)} | {200: 200, 201: 200, 202: 200}


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
