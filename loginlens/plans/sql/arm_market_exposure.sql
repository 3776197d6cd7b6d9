SELECT test_group, exper_name, country, count(*) AS contexts FROM exposure GROUP BY ALL
