-- Every product, inactive included, with its whole category row.
select p.*,
       case when c.id is null then null else
         {'id': c.id, 'name': c.name, 'display_name': c.display_name, 'description': c.description,
          'color': c.color, 'icon': c.icon, 'is_active': c.is_active, 'sort_order': c.sort_order,
          'created_at': c.created_at, 'updated_at': c.updated_at} end as category
from menu_products p left join menu_categories c on c.id = p.category_id
