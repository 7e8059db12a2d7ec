-- uses: dim_hospital
SELECT hospital_id, hospital_key FROM dim_hospital WHERE is_active
