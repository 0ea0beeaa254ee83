-- Every staff row without the credential hash.
select id, name, role, is_active, created_at, updated_at from staff_members
