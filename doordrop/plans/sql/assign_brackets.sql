SELECT
    upload_id,
    row_no,
    max(label) FILTER (dimension = 'income') AS income_bracket,
    max(label) FILTER (dimension = 'home_value') AS home_value_bracket
FROM predictor_values AS cell
LEFT JOIN value_brackets AS bracket
    ON bracket.heading = cell.heading AND value >= start AND value <= coalesce(finish, 'inf'::DOUBLE)
GROUP BY ALL
