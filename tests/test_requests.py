import datetime as dt


def test_prompt_table(spark):
    from matspark.plans.model import prompt_table

    answers = spark.createDataFrame(
        [(1, {"O": 0.5, "H": 0.25}, [7, 3], [0.12345, 2.0], ["Egap"])],
        "request_id long, composition map<string,double>, neighbor_ids array<bigint>, distances array<double>, ignored_keys array<string>",
    )
    parsed = spark.createDataFrame([(1, {"gap": 1.5})], "request_id long, props map<string,double>")
    text = prompt_table(answers, parsed).collect()[0]["prompt"]
    assert '"gap" : 1.5' in text and text.index('"H"') < text.index('"O"')
    assert "Nearest known materials: 7, 3" in text and "0.123, 2.000" in text and "Ignored properties: Egap" in text
