SELECT *, if({sold_recently: last_sold}, 'No', 'Yes') AS zero_mover FROM {sale_date}
