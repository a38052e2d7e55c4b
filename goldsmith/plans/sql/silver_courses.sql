SELECT course_id, code, name, credits, department, professor_id FROM courses
