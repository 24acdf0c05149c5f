-- Every lead with the details of its latest change.
WITH winners AS (
    SELECT * FROM lead_updates
    QUALIFY row_number() OVER (PARTITION BY lead_id ORDER BY changed_at DESC, update_id DESC) = 1
)
SELECT lead_id, coalesce(split, 'test') AS split,
    company_name, type_of_business, facebook_likes, twitter_followers, website, phone_number, contact, sale,
    update_id AS last_update_id
FROM winners LEFT JOIN (SELECT DISTINCT lead_id, split FROM leads) USING (lead_id)
UNION ALL BY NAME
SELECT DISTINCT * FROM leads ANTI JOIN winners USING (lead_id)
