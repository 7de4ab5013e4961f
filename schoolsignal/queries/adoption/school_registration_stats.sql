SELECT school_uid, count(DISTINCT mac_address) AS num_mac_addresses,
    count(DISTINCT created) AS num_registration_attempts,
    count(DISTINCT user_id) AS num_devices_registered,
    min(created_at) AS first_registration_attempt, max(created_at) AS latest_registration_attempt,
    count(*) - count(*) FILTER (NOT is_active) AS devices_still_logged_in
FROM registrations
GROUP BY school_uid
