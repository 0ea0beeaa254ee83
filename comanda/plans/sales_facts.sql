-- Lines of paid orders with their share of the order's tax: rounded down, then a cent each to those that lost most.
with sold as (
  select l.id as line_id, l.order_id, cast(o.created_at as date) as date, o.type, o.table_id, l.product_id, cast(l.quantity as bigint) as units,
    l.subtotal as net, cast(l.subtotal * 100 as bigint) * 12 as parts
  from (select * from order_lines qualify row_number() over (partition by id order by updated_at desc) = 1) l
  join (select * from pos_orders qualify row_number() over (partition by id order by updated_at desc) = 1) o on o.id = l.order_id
  where l.status <> 'cancelled' and o.status = 'paid'),
rounded as (select *, cast(floor(parts / 100.0) as bigint) as cents, ((parts % 100) + 100) % 100 as lost from sold),
placed as (select *, row_number() over (partition by order_id order by lost desc, line_id) as place,
  cast(round(cast(sum(parts) over (partition by order_id) as decimal(30,0)) / 100.0) as bigint) - sum(cents) over (partition by order_id) as missing from rounded),
staff as (select order_id, arg_max(struct_pack(s := staff_id), id).s as staff_id from created_by where order_id is not null group by order_id)
select p.line_id, p.order_id, p.date, p.type, t.section, m.category_id, p.product_id, s.staff_id, p.units, p.net,
  cast((p.cents + case when p.place <= p.missing then 1 else 0 end) / cast(100 as decimal(5,0)) as decimal(20,2)) as tax
from placed p left join menu_products m on m.id = p.product_id left join dining_tables t on t.id = p.table_id left join staff s on s.order_id = p.order_id
