SELECT dataset, pattern, count(*) AS frequency
FROM notes JOIN firings USING (text_id) JOIN cleaning_rules USING (step)
GROUP BY ALL
