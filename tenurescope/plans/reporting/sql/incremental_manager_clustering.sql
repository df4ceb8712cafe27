SELECT * FROM {{vw_manager_clustering}}
