"""Loading of delivered CSV files. The deliveries, damage included, are made up for the tests."""

from panelspark.plans.delivery import load_delivery

HEADER = "entity_id,entity_name,entity_label,region,tier,metric_id,metric_name,period,value\n"


def test_every_record_is_loaded_or_quarantined(spark, tmp_path):
    lines = [
        'DE,Germany,"Deutsch\nland",Europe,High,POP,"People, all",2020,83.10',
        "NA,Namibia,,Africa,Mid,POP,People,2020.0,",
        "FR,France,Frankreich,Europe,High,POP,People,2020",
        'IT,Italy,Italien,Europe,High,POP,"Peo ""ple""",2020,1,x',
        "ES,Spain,Spanien,Europe,High,POP,People,2020.5,n/a",
        "AT,Austria,Österreich,Europe,High,POP,People,2020,n/a",
        "only one field",
    ]
    (tmp_path / "a.csv").write_text(HEADER + "\n".join(lines) + "\n", "utf-8")
    (tmp_path / "b.csv").write_text(HEADER, "utf-8")
    panel, quarantine = load_delivery(spark, [f"{tmp_path}/a.csv", f"{tmp_path}/b.csv"], f"{tmp_path}/out")
    good = {r.entity_id: r for r in panel.collect()}
    assert {k: (r.entity_label, r.metric_name, r.period, r.value) for k, r in good.items()} == {
        "DE": ("Deutsch\nland", "People, all", 2020, 83.1),
        "NA": (None, "People", 2020, None),
    }
    bad = {r.entity_id: r for r in quarantine.collect()}
    assert {k: r.reason for k, r in bad.items()} == {"FR": "fields", "IT": "fields", "ES": "period", "AT": "value", "only one field": "fields"}
    assert bad["FR"].record.strip() == lines[2] and bad["IT"].record.strip() == lines[3] and bad["AT"].value == "n/a"
