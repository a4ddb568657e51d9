"""Schools, teachers, courses and comments (duox) from JSON responses.

School list rows are the base; the school detail response adds brand,
environment, service and teacher facts and, when it failed or is missing,
leaves them at their '' defaults (left join).  Main courses arrive as a list
literal inside a string and are read as data, never evaluated.  Teachers,
courses and comments are keyed to their school through the capture's entity
key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listing_lake.functions.clean import embedded_list
from listing_lake.operators.keyed import first_per_key, insert_if_absent
from listing_lake.plans.common import Tables, latest_by_seq, rejects_of
from listing_lake.sources.payloads import explode_records, json_pages

SOURCE = "duox"
PAGE_SIZE = 20

SCHOOL_LIST_SCHEMA = ("list ARRAY<STRUCT<id: STRING, schoolFullName: STRING, companyName: STRING, mainCourse: STRING, "
                      "provinceName: STRING, cityName: STRING, zoneName: STRING, schoolGps: STRING, address: STRING, "
                      "schoolBusiness: STRING, contactName: STRING, contactPhone: STRING, discription: STRING>>")
DETAIL_BLOCKS = {
    "schoolBrand": ["brandAward", "brandHistory", "brandSchoolCount", "brandStudentCount"],
    "schoolEnviroment": ["envArea", "envFacilities", "envFitment", "envHealth", "envPantry", "envParentRest",
                         "envType"],
    "schoolService": ["serviceDetail"],
    "schoolTeacher": ["teacherAge", "teacherCount", "teacherQualifier"],
}
SCHOOL_DETAIL_SCHEMA = ("dts STRUCT<" + ", ".join(
    f"{block}: STRUCT<" + ", ".join(f"{f}: STRING" for f in fields) + ">" for block, fields in DETAIL_BLOCKS.items())
    + ", schoolImage: STRING, imageTurn: STRING>")
# Types of the columns that a school's courses and comments are stored with; the rest is text.
COURSE_TYPES = {"id": "bigint", "school_id": "bigint", "age_start": "int", "age_end": "int", "per_price": "bigint",
                "package_price": "bigint", "student_count": "int"}
COMMENT_TYPES = {"school_id": "bigint", "id": "bigint", "comment_type": "int", "create_time": "timestamp_ntz", "type_id": "int"}
TEACHERS_SCHEMA = "school STRUCT<schoolFullName: STRING, teachers: ARRAY<STRUCT<id: STRING, name: STRING, image: STRING>>>"
COURSE_FIELDS = {"id": "id", "province": "provinceName", "city": "cityName", "zone": "zoneName",
                 "school_full_name": "schoolFullName", "course_name": "courseName", "gps": "gps",
                 "type_name1": "firstTypeName", "type_name2": "secondTypeName", "age_start": "propAgeStart",
                 "age_end": "propAgeEnd", "per_price": "perPrice", "package_price": "packagePrice",
                 "need_book": "needBook", "student_count": "studentCount", "course_image": "courseImage",
                 "discount": "discount"}
COURSES_SCHEMA = "list ARRAY<STRUCT<" + ", ".join(f"{v}: STRING" for v in COURSE_FIELDS.values()) + ">>"
COURSE_SCHEMA = "course STRUCT<address: STRING, business: STRING, courseDes: STRING, imageTurn: STRING>"
COMMENTS_SCHEMA = ("comments ARRAY<STRUCT<id: STRING, commentText: STRING, commentType: STRING, contactName: STRING, "
                   "contactPhone: STRING, createTime: STRING, typeId: STRING, typeName: STRING>>")


def _gps(c: F.Column, i: int) -> F.Column:
    return F.try_element_at(F.split(F.coalesce(c, F.lit("")), ","), F.lit(i))


def load(captures: DataFrame) -> dict:
    ctx = ["seq", "entity_key", "meta"]
    lists = json_pages(captures, SOURCE, "school_list", SCHOOL_LIST_SCHEMA, context=ctx).filter("ok")
    rows = explode_records(lists, "doc.list", keep=["seq"], alias="s")
    s = F.col("s")
    schools = rows.select(
        "seq", "position", s["id"].alias("id"), s["schoolFullName"].alias("full_name"),
        F.coalesce(s["companyName"], F.lit("")).alias("company_name"),
        F.array_join(F.transform(F.coalesce(embedded_list(s["mainCourse"]), F.array()),
                               lambda c: F.coalesce(F.get_json_object(c, "$.name"), c)), ",").alias("main_course"),
        s["provinceName"].alias("province"), s["cityName"].alias("city"), s["zoneName"].alias("zone"),
        _gps(s["schoolGps"], 1).alias("lng"), _gps(s["schoolGps"], 2).alias("lat"), s["address"].alias("address"),
        s["schoolBusiness"].alias("business"), F.coalesce(s["contactName"], F.lit("")).alias("contact"),
        s["contactPhone"].alias("phone"), s["discription"].alias("description"))
    schools = first_per_key(schools, ["id"], ["seq", "position"]).drop("seq", "position")
    details = json_pages(captures, SOURCE, "school", SCHOOL_DETAIL_SCHEMA, context=ctx).filter("ok")
    details = latest_by_seq(details.select(F.col("entity_key").alias("id"), "seq", F.col("doc.dts").alias("d")), "id")
    detail_cols = [F.coalesce(F.col("d")[b][f], F.lit("")).alias(f) for b, fs in DETAIL_BLOCKS.items() for f in fs]
    detail_cols += [F.coalesce(F.col("d.schoolImage"), F.lit("")).alias("school_image"),
                    F.coalesce(F.col("d.imageTurn"), F.lit("")).alias("image_turn")]
    schools = schools.join(details.drop("seq"), on="id", how="left").select(*schools.columns, *detail_cols)

    teachers = json_pages(captures, SOURCE, "teachers", TEACHERS_SCHEMA, context=ctx).filter("ok")
    teachers = explode_records(teachers, "doc.school.teachers", keep=["seq", "entity_key"], alias="t").select(
        "seq", "position", F.col("entity_key").alias("s_id"), F.col("t.id").alias("id"),
        F.col("t.name").alias("teacher_name"), F.col("t.image").alias("image"))
    teachers = first_per_key(teachers, ["s_id", "id"], ["seq", "position"]).drop("seq", "position")

    courses = json_pages(captures, SOURCE, "courses", COURSES_SCHEMA, context=ctx).filter("ok")
    courses = explode_records(courses, "doc.list", keep=["seq", "entity_key"], alias="c")
    courses = courses.select("seq", "position", F.col("entity_key").alias("s_id"),
                             *[F.col("c")[v].alias(k) for k, v in COURSE_FIELDS.items()])
    courses = (first_per_key(courses, ["s_id", "id"], ["seq", "position"]).drop("seq", "position")
               .withColumn("lng", _gps(F.col("gps"), 1)).withColumn("lat", _gps(F.col("gps"), 2)).drop("gps"))
    info = json_pages(captures, SOURCE, "course", COURSE_SCHEMA, context=ctx).filter("ok")
    info = latest_by_seq(info.select(F.col("entity_key").alias("id"), "seq", F.col("doc.course").alias("ci")), "id")
    courses = courses.join(info.drop("seq"), on="id", how="left").select(
        *courses.columns, *[F.coalesce(F.col("ci")[f], F.lit("")).alias(a) for f, a in
                            [("address", "address"), ("business", "business"), ("courseDes", "course_des"),
                             ("imageTurn", "image_turn")]])

    comments = json_pages(captures, SOURCE, "comments", COMMENTS_SCHEMA, context=ctx).filter("ok")
    comments = explode_records(comments, "doc.comments", keep=["seq", "entity_key", "meta"], alias="c").select(
        "seq", "position", F.col("entity_key").alias("s_id"), F.try_element_at("meta", F.lit("name")).alias("s_name"),
        F.col("c.id").alias("id"), F.col("c.commentText").alias("comment_text"),
        F.col("c.commentType").alias("comment_type"), F.coalesce("c.contactName", F.lit("")).alias("contact_name"),
        F.col("c.contactPhone").alias("contact_phone"), F.col("c.createTime").alias("create_time"),
        F.col("c.typeId").alias("type_id"), F.col("c.typeName").alias("type_name"))
    comments = first_per_key(comments, ["id"], ["seq", "position"]).drop("seq", "position")
    return {"schools": schools, "teachers": teachers, "courses": courses, "comments": comments}


def list_offsets(pages: int) -> list:
    """Request offsets of the school list: 0, then 21, 41, ... (pages of twenty after the first)."""
    return [0] + [PAGE_SIZE * i + 1 for i in range(1, pages)]


def duox_school_load(spark: SparkSession, base: str) -> DataFrame:
    return load(Tables(spark, base).captures([SOURCE]))["schools"]


def _records(captures: DataFrame, kind: str, schema: str, path: str) -> tuple[DataFrame, DataFrame]:
    """Elements of a list in each page (``r``), in order, with the school they belong to; and the pages without one."""
    pages = json_pages(captures, SOURCE, kind, schema)
    good = F.col("ok") & F.col(path).isNotNull()
    rows = explode_records(pages.filter(good), path, keep=["seq", "entity_key", "meta", "doc"], alias="r")
    return rows, rejects_of(pages.filter(~good), "no list")


def _typed(rows: DataFrame, types: dict[str, str]) -> DataFrame:
    return rows.select(*[F.col(c).try_cast(types[c]).alias(c) if c in types else F.col(c) for c in rows.columns])


def school_teachers(captures: DataFrame, stored: DataFrame | None = None) -> dict:
    """Teachers that are not stored yet, once per school and id, and the rejected pages."""
    rows, rejects = _records(captures, "teachers", TEACHERS_SCHEMA, "doc.school.teachers")
    rows = _typed(rows.select("seq", "position", F.col("entity_key").alias("school_id"), "r.id",
                              F.col("doc.school.schoolFullName").alias("school_name"), F.col("r.name").alias("teacher_name"), "r.image"),
                  {"school_id": "bigint", "id": "bigint"})
    return {"teachers": insert_if_absent(stored, rows, ["school_id", "id"], ["seq", "position"]).drop("seq", "position"),
            "rejects": rejects}


def school_comments(captures: DataFrame, stored: DataFrame | None = None) -> dict:
    """Comments that are not stored yet, once per school and id, and the rejected pages."""
    rows, rejects = _records(captures, "comments", COMMENTS_SCHEMA, "doc.comments")
    rows = _typed(rows.select(
        "seq", "position", F.col("entity_key").alias("school_id"), "r.id", F.try_element_at("meta", F.lit("name")).alias("school_name"),
        F.col("r.commentText").alias("comment_text"), F.col("r.commentType").alias("comment_type"),
        F.coalesce("r.contactName", F.lit("")).alias("contact_name"), F.col("r.createTime").alias("create_time"),
        F.col("r.typeId").alias("type_id"), F.col("r.typeName").alias("type_name")), COMMENT_TYPES)
    return {"comments": insert_if_absent(stored, rows, ["school_id", "id"], ["seq", "position"]).drop("seq", "position"),
            "rejects": rejects}


def school_courses(captures: DataFrame, stored: DataFrame | None = None) -> dict:
    """Listed courses joined to their own pages, and the ids of those without one (``pageless``)."""
    rows, rejects = _records(captures, "courses", COURSES_SCHEMA, "doc.list")
    names = {"school_name": "schoolFullName", "course_name": "courseName", "type1": "firstTypeName", "type2": "secondTypeName",
             "age_start": "propAgeStart", "age_end": "propAgeEnd", "per_price": "perPrice", "package_price": "packagePrice",
             "student_count": "studentCount", "discount": "discount"}
    rows = _typed(rows.select("seq", "position", "r.id", F.col("entity_key").alias("school_id"),
                              *[F.col("r")[field].alias(name) for name, field in names.items()]), COURSE_TYPES)
    listed = insert_if_absent(stored, rows, ["id"], ["seq", "position"]).drop("seq", "position")
    pages = json_pages(captures, SOURCE, "course", COURSE_SCHEMA, context=["seq", "entity_key"]).filter("ok and doc.course is not null")
    pages = first_per_key(pages.select(F.col("entity_key").try_cast("bigint").alias("id"), "seq", F.col("doc.course").alias("page")),
                          ["id"], ["seq"]).drop("seq")
    return {"courses": listed.join(pages, "id").select(
                *listed.columns, F.coalesce("page.address", F.lit("")).alias("address"), "page.business",
                F.col("page.courseDes").alias("description")),
            "pageless": listed.select("id").join(pages, "id", "left_anti"), "rejects": rejects}


def duox_teacher_load(spark: SparkSession, base: str) -> DataFrame:
    """Teachers of all schools."""
    return school_teachers(Tables(spark, base).captures([SOURCE], ["teachers"]))["teachers"]


def duox_course_load(spark: SparkSession, base: str) -> DataFrame:
    """Courses of all schools with prices, ages and address."""
    return school_courses(Tables(spark, base).captures([SOURCE], ["courses", "course"]))["courses"]


def duox_comment_load(spark: SparkSession, base: str) -> DataFrame:
    """Comments on all schools."""
    return school_comments(Tables(spark, base).captures([SOURCE], ["comments"]))["comments"]
