SELECT strftime(day, '%Y%m%d')::INT AS id_data, day::DATE AS data, year(day)::INT AS ano, month(day)::INT AS mes,
    day(day)::INT AS dia, quarter(day)::INT AS trimestre, (isodow(day) - 1)::INT AS dia_semana,
    dayname(day) AS nome_dia, (isodow(day) > 5)::INT AS is_fim_de_semana
FROM generate_series(TIMESTAMP '2016-01-01', TIMESTAMP '2020-12-31', INTERVAL 1 DAY) days(day)
