-- Outcome of each staff soft-delete request: unknown member, supervisor refused, or accepted.
select r.seq,
       case when s.id is null then 'not_found' when s.role = 'supervisor' then 'is_supervisor' else 'accepted' end as outcome
from patch_requests r left join staff_members s on s.id = r.target_id
where r.target = 'user' and r.kind = 'deactivate'
