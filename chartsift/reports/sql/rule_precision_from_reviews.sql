WITH belonging AS (
    SELECT rule_id, capture
    FROM searches
    JOIN (SELECT DISTINCT capture, regexp_replace(capture, '[^\PLa-zA-Z]', '_', 'g') AS masked FROM hit_reviews)
      ON regexp_full_match(masked, regex)
)
SELECT rule_id, count(verdict) AS reviews,
       count(*) FILTER (verdict = 'affirmed') AS affirmed, count(*) FILTER (verdict = 'negated') AS negated,
       count(*) FILTER (verdict = 'other_person') AS other_person, count(*) FILTER (verdict = 'template') AS template,
       affirmed / nullif(reviews, 0) AS affirmed_share
FROM rule_list LEFT JOIN belonging USING (rule_id) LEFT JOIN hit_reviews USING (capture)
GROUP BY rule_id
