nullif(concat_ws(',',
    {name_if_changed: $1_cost}, {name_if_changed: $1_retail}, {name_if_changed: $1_supplier},
    {name_if_changed: $1_supplier_code}, {name_if_changed: $1_case_pack}, {name_if_changed: $1_tax}
), '')
