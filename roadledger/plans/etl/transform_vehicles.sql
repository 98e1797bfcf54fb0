SELECT * FROM kept_vehicles
