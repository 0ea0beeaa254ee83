-- Active staff: id, name, role.
select id, name, role from staff_members where is_active
