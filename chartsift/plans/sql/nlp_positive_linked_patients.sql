CREATE OR REPLACE VIEW history_hits AS
SELECT * EXCLUDE (studyid), group_id AS studyid
FROM cohort_history JOIN text_hits USING (text_id) JOIN patient_groups USING (studyid);

SELECT * FROM positive_rows
