-- Lines served after their preparation time, or still open and due before the latest change of the log.
with l as (
  select * from order_lines qualify row_number() over (partition by id order by updated_at desc) = 1
), due as (
  select l.id, l.product_id, l.created_at, l.created_at + to_minutes(p.preparation_time) as due_at
  from l join menu_products p on p.id = l.product_id and p.preparation_time > 0
  where l.status <> 'cancelled' and l.created_at >= timestamptz '2024-01-01 00:00:00+00'
), served as (
  select d.id, min(c.changed_at) as served_at
  from due d join line_status_changes c on c.line_id = d.id and c.status = 'served' and c.changed_at >= d.created_at group by d.id
)
select id, product_id, due_at, served_at, (epoch_us(served_at) - epoch_us(due_at)) // 60000000
from due left join served using (id)
where served_at > due_at or (served_at is null and due_at < (select max(changed_at) from line_status_changes))
