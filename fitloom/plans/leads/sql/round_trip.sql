-- The leads as they come back from CSV: text that is empty or NA turns null.
SELECT * REPLACE (
    nullif(nullif(company_name, ''), 'NA') AS company_name,
    nullif(nullif(type_of_business, ''), 'NA') AS type_of_business,
    nullif(nullif(website, ''), 'NA') AS website,
    nullif(nullif(phone_number, ''), 'NA') AS phone_number,
    nullif(nullif(contact, ''), 'NA') AS contact
)
FROM leads
