SELECT * FROM patient_groups
