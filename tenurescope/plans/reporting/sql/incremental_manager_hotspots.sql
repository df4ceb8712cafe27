SELECT * FROM {{manager_hotspots}}
