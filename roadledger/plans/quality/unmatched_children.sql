SELECT * FROM lost_children
