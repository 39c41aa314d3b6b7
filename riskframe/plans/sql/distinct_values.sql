SELECT 'age' AS column_name, CAST(age AS VARCHAR) AS value, count(*) AS n FROM applicants GROUP BY age
UNION ALL SELECT 'gender' AS column_name, CAST(gender AS VARCHAR) AS value, count(*) AS n FROM applicants GROUP BY gender
UNION ALL SELECT 'marital_status' AS column_name, CAST(marital_status AS VARCHAR) AS value, count(*) AS n FROM applicants GROUP BY marital_status
UNION ALL SELECT 'dependents' AS column_name, CAST(dependents AS VARCHAR) AS value, count(*) AS n FROM applicants GROUP BY dependents
UNION ALL SELECT 'education' AS column_name, CAST(education AS VARCHAR) AS value, count(*) AS n FROM applicants GROUP BY education
UNION ALL SELECT 'profession' AS column_name, CAST(profession AS VARCHAR) AS value, count(*) AS n FROM applicants GROUP BY profession
UNION ALL SELECT 'residence_type' AS column_name, CAST(residence_type AS VARCHAR) AS value, count(*) AS n FROM applicants GROUP BY residence_type
UNION ALL SELECT 'months_residence' AS column_name, CAST(months_residence AS VARCHAR) AS value, count(*) AS n FROM applicants GROUP BY months_residence
UNION ALL SELECT 'months_company' AS column_name, CAST(months_company AS VARCHAR) AS value, count(*) AS n FROM applicants GROUP BY months_company
UNION ALL SELECT 'label' AS column_name, CAST(label AS VARCHAR) AS value, count(*) AS n FROM applicants GROUP BY label
