SELECT c.id AS case_id,
       unnest(list_distinct([
           CASE WHEN birth_date > death_date THEN 'born_after_death' END,
           CASE WHEN entered_date < death_date THEN 'entered_before_death' END,
           CASE WHEN exam_date < death_date THEN 'examined_before_death' END,
           CASE WHEN date_completed::DATE < death_date THEN 'certified_before_death' END,
           CASE WHEN birth_date <= death_date AND age_years <> year(death_date) - year(birth_date)
                     - (strftime(death_date, '%m%d') < strftime(birth_date, '%m%d'))::INT THEN 'age_mismatch' END
       ])) AS check_name,
       case_num
FROM cases c LEFT JOIN death_certificates d ON d.id = c.certificate_id
