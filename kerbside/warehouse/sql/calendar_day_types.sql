SELECT service_id, day_type
FROM calendar, (VALUES ('laborable'), ('fin_de_semana')) AS kinds(day_type)
WHERE list_contains(
    if(day_type = 'laborable', [monday, tuesday, wednesday, thursday, friday], [saturday, sunday]), '1')
