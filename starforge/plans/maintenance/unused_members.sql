SELECT * FROM {{stored_members}} ANTI JOIN {{fact_keys}} USING (table_name, member_id)
